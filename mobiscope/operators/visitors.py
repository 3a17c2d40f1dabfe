"""Mergeable summaries of the subscribers seen at each cell site and day.

A summary is a HyperLogLog sketch: a few kilobytes at most, however many
subscribers it stands for, and the union of two counts a subscriber once.
Sites meet their cities after events were summarised, so a busy site is one row
a day in that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Base-2 logarithm of a sketch's registers; the typical error is about 1.04 over their square root, 1.6 %.
REGISTERS = 12
SITE_DAY = ["antennaid", "date"]


def site_day_visitors(events: DataFrame) -> DataFrame:
    """One summary, ``visitors``, per (antennaid, date) with an event that has both ids."""
    seen = events.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull())
    return seen.groupBy(*SITE_DAY).agg(F.hll_sketch_agg("clientid", REGISTERS).alias("visitors"))


def united(summaries: DataFrame, *keys: str) -> DataFrame:
    """The summaries of each group of ``keys`` as one."""
    return summaries.groupBy(*keys).agg(F.hll_union_agg("visitors").alias("visitors"))


def rolling_reach(city_days: DataFrame, days: int = 7) -> DataFrame:
    """Subscribers per city in the last ``days`` calendar days and so far, for every date with a summary."""
    day = F.datediff(F.to_date("date", "dd/MM/yyyy"), F.lit("1970-01-01").cast("date"))
    so_far = Window.partitionBy("cityname").orderBy("day")
    estimate = lambda window: F.hll_sketch_estimate(F.hll_union_agg("visitors").over(window))
    return city_days.withColumn("day", day).select(
        "cityname",
        "date",
        estimate(so_far.rangeBetween(1 - days, 0)).alias("week_clients"),
        estimate(so_far.rangeBetween(Window.unboundedPreceding, 0)).alias("total_clients"),
    )
