"""Steps whose cost must not grow faster than their input, on made-up rows."""
from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from mobiscope import segments as sg
from mobiscope.functions.weekhours import SLOT_LABELS
from mobiscope.operators import events as ev
from mobiscope.operators import profiles as pr
from mobiscope.operators import reach
from mobiscope.operators import sequences as seq
from mobiscope.plans import segmentation
from mobiscope.sources import feeds
from mobiscope.sources.warehouse import Warehouse
from tests.feeds_builder import MANIFEST_SCHEMA, feed_frame, write_folder

LINES = [(f"C{i % 3}", f"02/03/2026-{i:02d}:00:00.000", f"A{i % 2}", f"f{i}", 1) for i in range(12)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_step_of_the_reach_plan_takes_few_jobs_however_many_bounds_fall(spark, scratch_dir):
    # The first site reaches nearly everyone, so what any other one adds falls far below its first count.
    visits = [("all", c) for c in range(300)] + [(f"A{a:03d}", c) for a in range(150) for c in (a, a + 1, a + 2)] + [("few", 300), ("few", 301), ("one", 302)]
    events = spark.createDataFrame([(f"C{c}", a) for a, c in visits], "clientid string, antennaid string")
    spark.sparkContext.setJobGroup("reach", "reach")
    plan = reach.reach_plan(Warehouse(spark, scratch_dir), events, 20, 1).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("reach"))
    spark.sparkContext.setJobGroup("", "")
    assert [(r.antennaid, r.new_clients) for r in plan] == [("all", 300), ("few", 2), ("one", 1)]
    assert 0 < jobs < 100


def test_stays_read_and_order_the_events_once(spark):
    plan = _plan(seq.stays(ev.timed_events(feed_frame(spark, feeds.EVENTS, LINES))))
    assert plan.count("Scan") == 1 and "Join" not in plan


def test_profiles_are_widened_only_when_complete(spark):
    events = ev.clean_events(feed_frame(spark, feeds.EVENTS, LINES))
    for weight in (pr.PAIR_TOTAL, pr.SLOT_COUNT):
        assert "pivotfirst" not in _plan(pr.week_hour_profile(events, weight)).lower()


def test_vectors_are_fitted_without_their_zeros(spark):
    features = sg.with_features(pr.week_hour_profile(ev.clean_events(feed_frame(spark, feeds.EVENTS, LINES))))
    compact = [r.features for r in sg.compact(features).collect()]
    assert all(isinstance(v, SparseVector) and v.size == 168 for v in compact)
    assert sorted(v.toArray().tolist() for v in compact) == sorted(r.features.toArray().tolist() for r in features.select(sg.FEATURES).collect())


def test_no_task_reads_a_large_share_of_the_training_rows(spark, monkeypatch):
    monkeypatch.setattr(sg, "ROWS_PER_PART", 50, raising=False)
    monkeypatch.setattr(sg, "kmeans", lambda k, seed: SimpleNamespace(fit=lambda vectors: vectors))
    slots = [F.lit(0).alias(s) for s in SLOT_LABELS[1:]]
    fitted = sg.fit(sg.with_features(spark.range(5000).coalesce(1).select(F.col("id").alias(SLOT_LABELS[0]), *slots)))
    rows = [r["count"] for r in fitted.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 5000 and max(rows) < 150


def test_clients_of_a_city_are_counted_in_parts_of_limited_size(spark, monkeypatch):
    scored = spark.range(1000).selectExpr("concat('C', id % 400) AS clientid", "concat('A', id % 5) AS antennaid", "CAST(id % 2 AS INT) AS prediction")
    sites = spark.createDataFrame([("A0", "Town"), ("A1", "Town"), ("A1", "City")], "antennaid string, cityname string")
    monkeypatch.setattr(sg, "ROWS_PER_PART", 50)
    monkeypatch.setattr(segmentation, "predict_segments", lambda *_: scored.coalesce(1))
    monkeypatch.setattr(segmentation, "FeedSet", lambda *_: SimpleNamespace(site_cities=sites))
    mix = segmentation.segment_city_mix(spark, "", "")
    plan = _plan(mix)
    assert "BroadcastHashJoin" not in plan and ", 20), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, mix.collect())) == [("City", 0, 100, 40), ("City", 1, 100, 40), ("Town", 0, 200, 80), ("Town", 1, 200, 80)]


def test_profiles_of_two_runs_are_compared_without_sending_them_to_every_task(spark, scratch_dir):
    manifest = [(r[3], "events", datetime(2026, 3, 2), "archive" if i < 6 else "inbox") for i, r in enumerate(LINES)]
    data = write_folder(spark, f"{scratch_dir}/feeds", {"event_feed": feed_frame(spark, feeds.EVENTS, LINES), "landed_files": spark.createDataFrame(manifest, MANIFEST_SCHEMA)})
    rates = segmentation.segment_transition_rate(spark, data, f"{scratch_dir}/root")
    assert "BroadcastHashJoin" not in _plan(rates)
    assert sum(r.clients for r in rates.collect()) == 3
