"""Named jobs as queries of ``(spark, data_dir)``.

Each runs its job into a fresh deployment root under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and returns what the job reports
or stores.  Jobs that keep state across runs (inbox loads, appends, models)
take an explicit root when called from the job modules directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mobiscope.plans import jobs, publish, segmentation
from mobiscope.session import new_run_root
from mobiscope.sources import feeds
from mobiscope.sources.warehouse import Warehouse


def _root(spark: SparkSession, name: str) -> str:
    return new_run_root(spark, name)


def clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, _root(spark, "clean_cities"))
    return jobs.load_cities(wh, feeds.read_feed(spark, data_dir, feeds.CITIES))


def clean_antennas(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, _root(spark, "clean_antennas"))
    jobs.load_cities(wh, feeds.read_feed(spark, data_dir, feeds.CITIES))
    return jobs.load_antennas(wh, feeds.read_feed(spark, data_dir, feeds.ANTENNAS))


def clean_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, _root(spark, "clean_clients"))
    return jobs.load_clients(wh, feeds.read_feed(spark, data_dir, feeds.CLIENTS))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, _root(spark, "clean_events"))
    return jobs.load_events(wh, feeds.read_feed(spark, data_dir, feeds.EVENTS))


def load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_all(spark, data_dir, _root(spark, "load_all"))


def ingest_pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_pending_events(spark, data_dir, _root(spark, "ingest_pending_events"))


def ingest_pending_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_pending_feeds(spark, data_dir, _root(spark, "ingest_pending_feeds"))


def append_pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first run that backfills archived files too, then a regular run."""
    root = _root(spark, "append_pending_events")
    jobs.append_pending_events(spark, data_dir, root, include_archived=True)
    return jobs.append_pending_events(spark, data_dir, root)


def events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.events_by_day(spark, data_dir, _root(spark, "events_by_day"))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_tables(spark, data_dir, _root(spark, "publish_tables"))


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.preview_tables(spark, data_dir, _root(spark, "preview_tables"))


def train_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.train_segments(spark, data_dir, _root(spark, "train_segments"))


def segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.segment_centers(spark, data_dir, _root(spark, "segment_centers"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.model_roundtrip(spark, data_dir, _root(spark, "model_roundtrip"))


def predict_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.predict_segments(spark, data_dir, _root(spark, "predict_segments"))


def load_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.load_and_train(spark, data_dir, _root(spark, "load_and_train"))


def load_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.load_and_predict(spark, data_dir, _root(spark, "load_and_predict"))


def train_segments_slot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.train_segments_slot_count(spark, data_dir, _root(spark, "train_segments_slot_count"))


def segment_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.segment_k_sweep(spark, data_dir, _root(spark, "segment_k_sweep"))


def segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.segment_demographics(spark, data_dir, _root(spark, "segment_demographics"))


def segment_city_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.segment_city_mix(spark, data_dir, _root(spark, "segment_city_mix"))


def city_week_hour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.city_week_hour_segments(spark, data_dir, _root(spark, "city_week_hour_segments"))


def antenna_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.antenna_segments(spark, data_dir, _root(spark, "antenna_segments"))


def _archive_then_inbox(merge, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Merge the archived files first, then the pending ones, into one root."""
    root = _root(spark, name)
    merge(spark, data_dir, root, zone=feeds.ZONE_ARCHIVE)
    return merge(spark, data_dir, root, zone=feeds.ZONE_INBOX)


def antenna_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archive_then_inbox(jobs.merge_antenna_positions, spark, data_dir, "antenna_latest_position")


def client_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archive_then_inbox(jobs.merge_client_attributes, spark, data_dir, "client_latest_attributes")


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archive_then_inbox(jobs.merge_client_history, spark, data_dir, "client_history")


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.enriched_events(spark, data_dir, _root(spark, "enriched_events"))


def site_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.site_reach_plan(spark, data_dir, _root(spark, "site_reach_plan"))


def segment_transition_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.segment_transition_rate(spark, data_dir, _root(spark, "segment_transition_rate"))


def pseudonymous_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """An export under the secret in the environment variable ``EXPORT_SECRET``."""
    return jobs.pseudonymous_export(spark, data_dir, _root(spark, "pseudonymous_export"), os.environ["EXPORT_SECRET"].encode())


def city_rolling_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archive_then_inbox(jobs.merge_city_reach, spark, data_dir, "city_rolling_reach_approx")


def commuter_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.commuter_regions(spark, data_dir, _root(spark, "commuter_regions"))


def city_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.city_coverage_gaps(spark, data_dir, _root(spark, "city_coverage_gaps"))


def anonymous_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.anonymous_client_groups(spark, data_dir, _root(spark, "anonymous_client_groups"))
