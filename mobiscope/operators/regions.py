"""Commuter regions: cities grouped around the centres that their residents work in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.sources.warehouse import Warehouse


def commuter_regions(wh: Warehouse, matrix: DataFrame) -> DataFrame:
    """The centre of every city in ``matrix`` (home_city, work_city, clients), and the steps to it.

    A city depends on the other city in which most of its residents work, if
    more commuters come to that one (ties: smaller names first).  Each pass
    doubles the steps that every city has followed, so a chain of any length
    takes few passes.
    """
    matrix = wh.write(matrix, "commuters")
    commutes = matrix.where("home_city != work_city")
    names = matrix.select(F.explode(F.array("home_city", "work_city")).alias("cityname")).distinct()
    arrivals = commutes.groupBy(F.col("work_city").alias("cityname")).agg(F.sum("clients").alias("in_commuters"))
    most = F.min(F.struct(-F.col("clients"), "work_city"))["work_city"]
    mains = commutes.groupBy(F.col("home_city").alias("cityname")).agg(most.alias("main_destination"))
    cities = names.join(arrivals, "cityname", "left").na.fill(0, ["in_commuters"]).join(mains, "cityname", "left")
    cities = wh.write(cities, "commuter_cities")

    other = cities.select(F.col("cityname").alias("main_destination"), F.col("in_commuters").alias("theirs"))
    # The name decides between equals; a centre is its own goal.
    outranked = (F.col("theirs") > F.col("in_commuters")) | ((F.col("theirs") == F.col("in_commuters")) & (F.col("main_destination") < F.col("cityname")))
    depends = F.coalesce(outranked, F.lit(False))
    goals = cities.join(other, "main_destination", "left").select(
        "cityname", F.when(depends, F.col("main_destination")).otherwise(F.col("cityname")).alias("centre"), depends.cast("int").alias("depth")
    )
    step, moving = 0, True
    while moving:
        goals = wh.write(goals, f"commuter_goals/{step}")
        onward = goals.select(F.col("cityname").alias("centre"), F.col("centre").alias("next"), F.col("depth").alias("more"))
        ahead = goals.join(onward, "centre")
        moving, step = not ahead.where("more > 0").isEmpty(), step + 1
        if moving:
            goals = ahead.select("cityname", F.col("next").alias("centre"), (F.col("depth") + F.col("more")).alias("depth"))
    return cities.join(goals, "cityname").select("cityname", "in_commuters", "main_destination", "centre", "depth")
