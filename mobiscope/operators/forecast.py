"""Expected events of every cell site in each hour of the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiscope.functions.weekhours import SLOT_LABELS


def week_forecast(timed: DataFrame, monday: date, weeks: int = 3) -> DataFrame:
    """``usual``, ``forecast`` and ``actual`` events per antenna and hour of the week that starts on ``monday``.

    ``usual`` is the mean of the ``weeks`` before, and only these shape the
    forecast.  Few events make a mean noisy, so it is drawn towards the site's
    weekly total spread as all sites' traffic is.  How far follows from the
    site's own counts: a count varies by about itself, so what its slots
    differ from the common rhythm beyond that is the site's own habit.
    Sites without an event in those weeks have no rows.
    """
    day = F.col("day")
    within = (day >= monday - timedelta(weeks=weeks)) & (day < monday + timedelta(weeks=1))
    known = timed.where(F.col("antennaid").isNotNull() & within)
    slots = known.groupBy("antennaid", "weekhour").agg(F.count_if(day < monday).alias("past"), F.count_if(day >= monday).alias("actual"))
    sites = slots.groupBy("antennaid").agg(F.sum("past").alias("total")).where("total > 0")
    every = sites.withColumn("weekhour", F.explode(F.array(*map(F.lit, SLOT_LABELS))))
    rhythm = slots.groupBy("weekhour").agg(F.sum("past").alias("n"))
    rhythm = rhythm.select("weekhour", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    rows = every.join(slots, ["antennaid", "weekhour"], "left").join(rhythm, "weekhour", "left").na.fill(0, ["past", "actual", "share"])

    rows = rows.withColumns({"usual": F.col("past") / weeks, "common": F.col("total") / weeks * F.col("share")})
    apart = F.sum((F.col("usual") - F.col("common")) ** 2).over(Window.partitionBy("antennaid"))
    noise = F.col("total") / weeks**2
    own = F.when(apart > noise, 1 - noise / apart).otherwise(0.0)
    return rows.select("antennaid", "weekhour", "usual", (own * F.col("usual") + (1 - own) * F.col("common")).alias("forecast"), "actual")
