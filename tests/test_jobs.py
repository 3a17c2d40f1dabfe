from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mobiscope.plans import jobs, segmentation
from mobiscope.sources import feeds
from mobiscope.sources.warehouse import Warehouse
from tests.feeds_builder import MANIFEST_SCHEMA, feed_frame, write_folder

CITY = ("Town", "100", "0,0", "4,0", "4,4", "0,4", "0,2")


def _folder(spark, path):
    events = [
        ("ClientId", "Date", "AntennaId", "e1", 1),
        ("C1", "02/03/2026-10:00:00.000", "A1", "e1", 2),
        ("C1", "02/03/2026-10:00:00.000", "A1", "e1", 3),
        ("C2", "31/02/2026-10:00:00.000", "A1", "e1", 4),
        ("C2", "03/03/2026-23:00:00.000", "A2", "e2", 1),
        (None, "04/03/2026-08:00:00.000", "A2", "e2", 2),
    ]
    manifest = spark.createDataFrame(
        [
            ("e1", "events", datetime(2026, 3, 2, 12), "archive"),
            ("e2", "events", datetime(2026, 3, 4, 12), "inbox"),
            ("c1", "cities", datetime(2026, 3, 1), "archive"),
            ("a1", "antennas", datetime(2026, 3, 1, 1), "inbox"),
            ("k1", "clients", datetime(2026, 3, 1, 2), "inbox"),
        ],
        MANIFEST_SCHEMA,
    )
    return write_folder(spark, path, {
        "event_feed": feed_frame(spark, feeds.EVENTS, events),
        "city_feed": feed_frame(spark, feeds.CITIES, [(*CITY, "c1", 1), (*CITY, "c1", 2)]),
        "antenna_feed": feed_frame(spark, feeds.ANTENNAS, [("A1", "5", "1.0", "1.0", "a1", 1), ("A2", "x", "9.0", "9.0", "a1", 2)]),
        "client_feed": feed_frame(spark, feeds.CLIENTS, [("C1", " 41 ", "F", "ES", "single", "low", "k1", 1), ("C1", "41", "F", "ES", "single", "low", "k1", 2)]),
        "landed_files": manifest,
    })


def test_load_all_reports_tables(spark, scratch_dir):
    data = _folder(spark, f"{scratch_dir}/data")
    report = {r.table_name: r.rows_written for r in jobs.load_all(spark, data, f"{scratch_dir}/wh").collect()}
    assert report == {"cities": 1, "antennas": 1, "clients": 1, "events": 4, "profiles": 2}
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    assert wh.read("load_audit").first().asDict() == {"lines_read": 5, "lines_kept": 4, "lines_rejected": 1}
    assert wh.read("quarantine/events").first().reason == "calendar"
    assert len(wh.read("profiles").columns) == 170


def test_ingest_pending_events_is_repeatable(spark, scratch_dir):
    data = _folder(spark, f"{scratch_dir}/data")
    root = f"{scratch_dir}/wh"
    first = sorted((r.clientid or "", r.date) for r in jobs.ingest_pending_events(spark, data, root).collect())
    assert first == [("", "04/03/2026"), ("C2", "03/03/2026")]
    again = sorted((r.clientid or "", r.date) for r in jobs.ingest_pending_events(spark, data, root).collect())
    assert again == first
    archived = [r.file_name for r in Warehouse(spark, root).archived().collect()]
    assert archived == ["e2"]


def test_append_pending_events_never_doubles(spark, scratch_dir):
    data = _folder(spark, f"{scratch_dir}/data")
    root = f"{scratch_dir}/wh"
    jobs.append_pending_events(spark, data, root, include_archived=True)
    # A repeated backfill after a failure replaces each file's rows.
    Warehouse(spark, root).archived()
    all_rows = jobs.append_pending_events(spark, data, root, include_archived=True)
    assert all_rows.count() == 4
    assert jobs.append_pending_events(spark, data, root).count() == 4


def test_runs_that_fail_before_archiving_leave_no_lines(spark, scratch_dir, monkeypatch):
    data, root = _folder(spark, f"{scratch_dir}/data"), f"{scratch_dir}/wh"

    def fail(*_):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "archive", fail)
        for job in (jobs.append_pending_events, jobs.merge_client_history):
            with pytest.raises(OSError):
                job(spark, data, root)
    assert jobs.append_pending_events(spark, data, root).count() == 2
    assert jobs.append_pending_events(spark, data, root, include_archived=True).count() == 4
    history = jobs.merge_client_history(spark, data, root).collect()
    assert [(r.clientid, r.age, r.valid_to) for r in history] == [("C1", 41, None)]
    assert jobs.merge_client_history(spark, data, root).count() == 1


def test_segment_jobs(spark, scratch_dir):
    """Two profiles that differ: each is its own cluster, at no distance from its centre."""
    data, root = _folder(spark, f"{scratch_dir}/data"), f"{scratch_dir}/wh"
    trained = segmentation.load_and_train(spark, data, root).collect()
    assert [(r.members, round(r.sse, 9)) for r in trained] == [(1, 0), (1, 0)]
    scored = {(r.clientid, r.antennaid): r.prediction for r in segmentation.load_and_predict(spark, data, root).collect()}
    assert set(scored) == {("C1", "A1"), ("C2", "A2")} and set(scored.values()) == {0, 1}
    sweep = segmentation.segment_k_sweep(spark, data, root).collect()
    assert [(r.k, round(r.sse, 9)) for r in sweep] == [(2, 0)]
    levels = segmentation.segment_demographics(spark, data, root).collect()
    own = {scored["C1", "A1"]: "low", scored["C2", "A2"]: None}
    assert {(r.prediction, r.socioeconomiclevel, r.profiles, r.clients) for r in levels} == {(p, level, 1, 1) for p, level in own.items()}
    mix = segmentation.segment_city_mix(spark, data, root).collect()
    assert [tuple(r) for r in mix] == [("Town", scored["C1", "A1"], 1, 1)]
    assert segmentation.model_roundtrip(spark, data, root).where("saved = loaded").count() == 336


def test_ingest_pending_feeds_and_events_by_day(spark, scratch_dir):
    data = _folder(spark, f"{scratch_dir}/data")
    root = f"{scratch_dir}/wh"
    report = {r.feed: (r.files, r.lines_read) for r in jobs.ingest_pending_feeds(spark, data, root).collect()}
    assert report == {"antennas": (1, 2), "clients": (1, 2), "events": (1, 2)}
    assert jobs.ingest_pending_feeds(spark, data, root).count() == 0
    located = Warehouse(spark, root).read("antennas").collect()
    assert [(r.antennaid, r.intensity) for r in located] == [("A1", 5)]
    days = sorted(tuple(r) for r in jobs.events_by_day(spark, data, root).collect())
    assert days == [("2026", "03", "02", 2), ("2026", "03", "03", 1), ("2026", "03", "04", 1)]
    stored = jobs.read_events_by_day(Warehouse(spark, root))
    assert stored.where(F.col("day") == "02").count() == 2


def test_merges_touch_only_named_keys(spark, scratch_dir):
    data = _folder(spark, f"{scratch_dir}/data")
    root = f"{scratch_dir}/wh"
    # Nothing archived for antennas: the first merge leaves the table empty.
    assert jobs.merge_antenna_positions(spark, data, root, zone="archive").count() == 0
    rows = {r.antennaid: (r.x, r.y, list(r.located_in)) for r in jobs.merge_antenna_positions(spark, data, root).collect()}
    assert rows == {"A1": (1.0, 1.0, ["Town"]), "A2": (9.0, 9.0, [])}
    again = {r.antennaid: (r.x, r.y, list(r.located_in)) for r in jobs.merge_antenna_positions(spark, data, root).collect()}
    assert again == rows
    attrs = jobs.merge_client_attributes(spark, data, root).collect()
    assert [(r.clientid, r.age) for r in attrs] == [("C1", 41)]
    history = jobs.merge_client_history(spark, data, root).collect()
    assert [(r.clientid, r.age, r.valid_to) for r in history] == [("C1", 41, None)]
