"""Per-subscriber event sequences: moves between cell sites, stays and their length by hour of the week.

A subscriber's events (both ids present) are ordered by event time, ties by
antennaid.  Ordering a subscriber's whole history in one window would put a
very busy subscriber in one task, so the order is built in two exact levels:

1. events are windowed per (subscriber, time bucket), a bounded slice of time;
2. each bucket is summarised by its first and last event, and the summaries,
   at most one row per bucket, are windowed per subscriber to stitch every
   bucket to the previous non-empty one.

Together they give every event its true predecessor in the full order, so the
results equal a single per-subscriber window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET = "hour"
DEFAULT_STAY_GAP_MINUTES = 30


def _bucketed(events: DataFrame, bucket: str) -> DataFrame:
    keyed = events.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull())
    return keyed.withColumn("_bucket", F.date_trunc(bucket, F.col("ts")).cast("timestamp_ntz"))


def _with_predecessors(events: DataFrame, bucket: str) -> DataFrame:
    """Every event with ``prev_ts`` and ``prev_antenna`` of its predecessor in
    the subscriber's full (ts, antennaid) order; null for the first event."""
    b = _bucketed(events, bucket)
    w = Window.partitionBy("clientid", "_bucket").orderBy("ts", "antennaid")
    local = b.withColumn("_prev", F.lag(F.struct("ts", "antennaid")).over(w))
    summary = b.groupBy("clientid", "_bucket").agg(F.max(F.struct("ts", "antennaid")).alias("_last"))
    ws = Window.partitionBy("clientid").orderBy("_bucket")
    carry = summary.select("clientid", "_bucket", F.lag("_last").over(ws).alias("_carry"))
    stitched = local.join(carry, ["clientid", "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return stitched.select(
        *[c for c in events.columns],
        "_bucket",
        prev.getField("ts").alias("prev_ts"),
        prev.getField("antennaid").alias("prev_antenna"),
        F.col("_prev").isNull().alias("_first_in_bucket"),
    )


def transitions(events: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Consecutive event pairs of a subscriber at two different antennas:
    clientid, from_antenna, to_antenna, ts and date of the later event, and
    prev_ts, the time of the earlier one."""
    p = _with_predecessors(events, bucket)
    return p.where(F.col("prev_antenna").isNotNull() & (F.col("prev_antenna") != F.col("antennaid"))).select(
        "clientid",
        F.col("prev_antenna").alias("from_antenna"),
        F.col("antennaid").alias("to_antenna"),
        "ts",
        "date",
        "prev_ts",
    )


def transition_counts(moves: DataFrame) -> DataFrame:
    return moves.groupBy("from_antenna", "to_antenna").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("clientid").alias("clients"),
    )


def stays(events: DataFrame, gap_minutes: int = DEFAULT_STAY_GAP_MINUTES, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of a subscriber's consecutive events at one antenna with
    gaps of at most ``gap_minutes``: clientid, antennaid, start_time, end_time,
    events (repeats included).

    Events are put in order once, within their buckets, and reduced to runs.
    Only the first and last run of a bucket can go on in another one, so only
    those are put in order per subscriber.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    order = Window.partitionBy("clientid", "_bucket").orderBy("ts", "antennaid")
    located = _bucketed(events, bucket).withColumn("_prev", F.lag(F.struct("ts", "antennaid")).over(order))
    start = F.col("_prev").isNull() | (F.col("_prev.antennaid") != F.col("antennaid")) | ((F.col("ts") - F.col("_prev.ts")) > gap)
    # Copies of one event (equal time and antenna) are peers in the order, so they all get the number of one run.
    numbered = located.withColumn("_run", F.sum(start.cast("int")).over(order))
    runs = numbered.groupBy("clientid", "_bucket", "_run", "antennaid").agg(
        F.min("ts").alias("start_time"), F.max("ts").alias("end_time"), F.count(F.lit(1)).alias("events")
    )
    last = F.max("_run").over(Window.partitionBy("clientid", "_bucket"))
    runs = runs.withColumn("_inner", F.when((F.col("_run") > 1) & (F.col("_run") < last), F.struct("_bucket", "_run")))
    across = Window.partitionBy("clientid", "_inner").orderBy("_bucket", "_run")
    stitched = runs.withColumn("_prev", F.lag(F.struct("_bucket", "antennaid", "end_time")).over(across))
    apart = (
        F.col("_prev").isNull()
        | (F.col("_prev._bucket") == F.col("_bucket"))
        | (F.col("_prev.antennaid") != F.col("antennaid"))
        | ((F.col("start_time") - F.col("_prev.end_time")) > gap)
    )
    return stitched.withColumn("_stay", F.sum(apart.cast("int")).over(across)).groupBy("clientid", "_inner", "_stay", "antennaid").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("events").alias("events")
    ).select("clientid", "antennaid", "start_time", "end_time", "events")


_HOUR_MS = 3_600_000


def dwell_minutes(stays: DataFrame) -> DataFrame:
    """Minutes of presence per (antennaid, weekhour), every stay divided at each full clock hour.

    Times count on the wall clock, from whole milliseconds since 1970 without
    any time zone, so every hour has 60 minutes.
    """
    since = lambda ts: f"CAST(1000 * CAST(CAST({ts} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(18, 6)) AS BIGINT)"
    timed = stays.select("antennaid", F.expr(since("start_time")).alias("start"), F.expr(since("end_time")).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / _HOUR_MS), F.floor(F.col("end") / _HOUR_MS))
    parts = timed.where("end > start").withColumn("hour", F.explode(hours))
    length = F.least("end", (F.col("hour") + 1) * _HOUR_MS) - F.greatest("start", F.col("hour") * _HOUR_MS)
    # Hours are summed as numbers; 1970 began on a Thursday.
    weekday, hour = F.pmod(F.floor(F.col("hour") / 24) + 3, F.lit(7)) + 1, F.pmod("hour", F.lit(24))
    label = F.concat(weekday.cast("string"), F.lit("-"), F.lpad(hour.cast("string"), 2, "0"))
    sums = parts.groupBy("antennaid", label.alias("weekhour")).agg(F.sum(length).alias("ms"))
    return sums.where("ms > 0").select("antennaid", "weekhour", (F.col("ms") / 60_000).alias("minutes"))
