"""Small made-up feeds whose results are worked out by hand: ties, far-off vertices, late files, empty texts, time zones."""
from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from mobiscope.operators.spatial import locate_points
from mobiscope.plans import analytics, jobs, segmentation
from mobiscope.sources import feeds
from mobiscope.sources.warehouse import Warehouse

from feeds_builder import MANIFEST_SCHEMA, feed_frame, write_folder


def test_a_city_with_a_far_off_vertex_is_joined_like_any_other(spark):
    ring = ", ".join(f"lon{i} double, lat{i} double" for i in range(1, 6))
    square = (0.0, 0.0, 2.0, 0.0, 2.0, 2.0, 0.0, 2.0, 0.0, 1.0)
    far = (0.0, 0.0, 4e8, 0.0, 4e8, 4.0, 0.0, 4.0, 0.0, 2.0)
    cities = spark.createDataFrame([("near", *square), ("far", *far)], f"cityname string, {ring}")
    points = spark.createDataFrame([("a", 1.0, 1.0), ("b", 3e8, 3.0), ("c", -1.0, 1.0), ("d", 9.0, 3.5)], "site string, x double, y double")
    assert sorted((r.site, r.cityname) for r in locate_points(points, cities).collect()) == [("a", "far"), ("a", "near"), ("b", "far"), ("d", "far")]


@pytest.fixture()
def madrid(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_files_landed_at_one_moment_share_the_landing_before(spark, scratch_dir):
    noon = datetime(2026, 3, 2, 12)
    manifest = [("f0", "events", datetime(2026, 3, 2, 9), "archive"), ("f1", "events", noon, "inbox"), ("f2", "events", noon, "inbox")]
    lines = [("C1", "02/03/2026-10:00:00.000", "A", f, 1) for f in ("f1", "f2")]
    tables = {"event_feed": feed_frame(spark, feeds.EVENTS, lines), "landed_files": spark.createDataFrame(manifest, MANIFEST_SCHEMA)}
    report = analytics.late_event_report(spark, write_folder(spark, scratch_dir, tables)).collect()
    assert sorted((r.file_name, r.valid_lines, r.late_lines) for r in report) == [("f1", 1, 0), ("f2", 1, 0)]


def test_slot_count_profiles_follow_a_new_events_load(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    load = lambda client: jobs.load_events(wh, feed_frame(spark, feeds.EVENTS, [(client, "02/03/2026-10:00:00.000", "A", "f", 1)]))
    load("C1")
    source = write_folder(spark, f"{scratch_dir}/feeds", {"event_feed": feed_frame(spark, feeds.EVENTS, [("C1", "02/03/2026-10:00:00.000", "A", "f", 1)])})
    segmentation.stored_profiles(wh, source, "slot_count")
    load("C2")
    assert [r.clientid for r in segmentation.stored_profiles(wh, source, "slot_count").collect()] == ["C2"]


def test_load_jobs_take_landed_text_files(spark, scratch_dir):
    lines = {
        feeds.CITIES: ["Town;1000;0,0;2,0;2,2;0,2;0,1"],
        feeds.ANTENNAS: ["AntennaId;Intensity;X;Y", "A;5;1;1", "B;5;9;9"],
        feeds.CLIENTS: ["C1;30;F;ES;single;low", "C1;30;F;ES;single;low"],
        feeds.EVENTS: ["C1;02/03/2026-10:00:00.000;A", "C1;02/03/2026-25:00:00.000;A"],
    }
    tables = {}
    for feed, rows in lines.items():
        path = Path(scratch_dir, "text", feed.name)
        path.mkdir(parents=True)
        (path / "f").write_text("\n".join(rows) + "\n", encoding="utf-8")
        tables[feed.table] = feed_frame(spark, feed, [(*row.split(";"), "f", n) for n, row in enumerate(rows, 1)])
    source = write_folder(spark, f"{scratch_dir}/tables", tables)
    reports = [jobs.load_all(spark, d, f"{scratch_dir}/out-{i}").collect() for i, d in enumerate((source, f"{scratch_dir}/text"))]
    assert reports[0] == reports[1] and {r.table_name: r.rows_written for r in reports[0]}["events"] == 1
    for table in ("cities", "antennas", "clients", "events", "profiles"):
        a, b = (Warehouse(spark, f"{scratch_dir}/out-{i}").read(table) for i in (0, 1))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and not a.isEmpty()
