"""Withdrawn files and erased subscribers leave no trace in the stored tables."""
from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

from mobiscope.plans import jobs
from mobiscope.sources import feeds
from mobiscope.sources.warehouse import Warehouse
from tests.feeds_builder import MANIFEST_SCHEMA, feed_frame, write_folder

TOWN = ("Town", "100", "0,0", "4,0", "4,4", "0,4", "0,2")
VILLE = ("Ville", "10", "1,1", "3,1", "3,3", "1,3", "1,2")
AT = "0{}/03/2026-10:00:00.000"


def _rows(wh: Warehouse, table: str) -> Counter:
    return Counter(map(tuple, wh.read(table).collect()))


def test_withdrawn_files_leave_tables_as_if_they_never_arrived(spark, scratch_dir):
    person = lambda who, file, line: (who, "41", "F", "ES", "single", "low", file, line)
    lines = {
        "cities": [(*TOWN, "c1", 1), (*VILLE, "c2", 1), (*TOWN, "c2", 2)],
        "antennas": [("A1", "5", "2.0", "2.0", "a1", 1), ("A2", "5", "2.0", "2.0", "a2", 1)],
        "clients": [person("C1", "k1", 1), person("C1", "k2", 1), person("C2", "k2", 2)],
        "events": [("C1", AT.format(2), "A1", "e1", 1), ("C1", AT.format(3), "A1", "e2", 1), ("C2", AT.format(3), "A2", "e2", 2)],
    }
    names = sorted({(r[-2], feed) for feed, rows in lines.items() for r in rows})
    tables = lambda gone: {f"{n[:-1] if n != 'cities' else 'city'}_feed": feed_frame(spark, feeds.FEEDS[n], [r for r in rows if r[-2] not in gone]) for n, rows in lines.items()}
    manifest = {"landed_files": spark.createDataFrame([(f, n, datetime(2026, 3, 9), "inbox") for f, n in names], MANIFEST_SCHEMA)}
    data = write_folder(spark, f"{scratch_dir}/data", tables(()) | manifest)
    listed = lambda *files: spark.createDataFrame([(f, n) for f, n in names if f in files], "file_name string, feed string")

    def withdrawn(root: str, *steps: tuple[str, ...]) -> tuple[dict, list]:
        jobs.load_all(spark, data, root)
        reports = [[tuple(r) for r in jobs.withdraw_landed_files(spark, data, root, listed(*files)).collect()] for files in steps]
        return {t: _rows(Warehouse(spark, root), t) for t in jobs.CLEAN_TABLES}, reports

    gone = ("c2", "a2", "k2", "e2")
    jobs.load_all(spark, write_folder(spark, f"{scratch_dir}/rest", tables(gone) | manifest), f"{scratch_dir}/never")
    never = {t: _rows(Warehouse(spark, f"{scratch_dir}/never"), t) for t in jobs.CLEAN_TABLES}
    together, reports = withdrawn(f"{scratch_dir}/together", gone, gone)
    assert together == never == withdrawn(f"{scratch_dir}/apart", ("e2", "c2"), ("a2",), ("k2",))[0]
    assert reports[0] == [("cities", 2, 1), ("antennas", 4, 1), ("clients", 2, 1), ("events", 3, 1), ("profiles", 2, 1)]
    assert reports[1] == [(t, n, n) for t, _, n in reports[0]]
    # Loads that follow leave the files out, too.
    jobs.load_all(spark, data, f"{scratch_dir}/together")
    assert _rows(Warehouse(spark, f"{scratch_dir}/together"), "events") == never["events"]
    # A feed without any line left has an empty table.
    emptied, _ = withdrawn(f"{scratch_dir}/emptied", ("c1", "c2", "k1", "k2", "e1", "e2"))
    assert not any(emptied.values())
