"""Landed text files: quoted fields, late-dated files and the load of all four feeds."""
from __future__ import annotations

import os
import time

from mobiscope.functions.weekhours import SLOT_LABELS
from mobiscope.plans import jobs
from mobiscope.sources import feeds
from mobiscope.sources.warehouse import Warehouse


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_quoted_fields_read_back_exactly(spark, scratch_dir):
    # Made-up lines with separators, quotes and line breaks in fields, an empty line and stray quotes.
    write(scratch_dir, "a.csv", 'ClientId;Date;AntennaId\r\n"a;b";"x""y\nz";A1\n\nst"ray;5" x;" q "\n"a""";"";"\r\n"\n"x"y;;last')
    rows = sorted(tuple(r)[4:] + tuple(r)[:3] for r in feeds.read_landed_text(spark, scratch_dir, feeds.EVENTS).collect())
    assert rows == [
        (1, "ClientId", "Date", "AntennaId"), (2, "a;b", 'x"y\nz', "A1"), (3, None, None, None),
        (4, 'st"ray', '5" x', " q "), (5, 'a"', None, "\r\n"), (6, '"x"y', None, "last"),
    ]


def test_loading_text_files_fills_all_tables(spark, scratch_dir):
    text, root = f"{scratch_dir}/text", f"{scratch_dir}/tables"
    # A made-up town whose name holds the separator, with one site inside it.
    write(f"{text}/cities", "c.csv", 'CityName;Population;X1;X2;X3;X4;X5\n"Bosnia; Herzegovina";10;0,0;4,0;4,4;0,4;0,2\n')
    write(f"{text}/antennas", "a.csv", "A1;5;1.0;1.0\n")
    write(f"{text}/clients", "k1.csv", "C1;41;F;ES;single;low\nC1;41;F;ES;single;low\n")
    write(f"{text}/clients", "k2.csv", "ClientId;Age;Gender;Nationality;CivilStatus;SocioeconomicLevel\n")
    write(f"{text}/events", "e.csv", 'C1;02/03/2026-10:00:00.000;A1\n"C\n1";bad;A1\n')
    report = {r.feed: tuple(r)[1:] for r in jobs.load_text_feeds(spark, text, root).collect()}
    assert report == {"cities": (1, 1, 1), "antennas": (1, 1, 1), "clients": (2, 2, 1), "events": (1, 2, 1)}
    wh = Warehouse(spark, root)
    assert wh.read("cities").first().cityname == "Bosnia; Herzegovina"
    assert wh.read("antennas").first().cityid == wh.read("cities").first().cityid
    assert wh.read("load_audit").first().asDict() == {"lines_read": 2, "lines_kept": 1, "lines_rejected": 1}
    assert [wh.read("profiles").first()[s] for s in SLOT_LABELS[9:12]] == [0, 1, 0]
