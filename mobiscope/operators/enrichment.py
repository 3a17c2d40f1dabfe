"""The master data in force at the time of an event.

Lines of one key succeed one another in the order they were delivered.  Each is
in force from the time its file landed until the next one's did, and the first
one also before that.  Events meet these spells in an ordinary join on the key,
so no site's or subscriber's events are ever sorted by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def spells(lines: DataFrame, key: str) -> DataFrame:
    """``lines`` with the time ``_from`` and ``_to`` which each is in force, open where null.

    ``_order`` gives the order of delivery, with the time of landing as its
    field ``landed_at``; it is dropped.  Of lines that landed together only the last
    is in force, and before anything landed the very first one.
    """
    delivered = Window.partitionBy(key).orderBy("_order")
    first = F.lag("_order").over(delivered).isNull()
    begun = lines.withColumn("_from", F.when(~first, F.col("_order.landed_at")))
    ended = begun.withColumn("_to", F.lead("_order.landed_at").over(delivered)).drop("_order")
    return ended.where(F.col("_from").isNull() | F.col("_to").isNull() | (F.col("_from") < F.col("_to")))


def with_line_in_force(events: DataFrame, lines: DataFrame, key: str, at: str) -> DataFrame:
    """Every event with the columns of the spell of its ``key`` that holds time ``at``; null where the key has none."""
    named = lines.withColumnRenamed(key, "_key")
    begun = F.col("_from").isNull() | (F.col("_from") <= F.col(at))
    open_still = F.col("_to").isNull() | (F.col(at) < F.col("_to"))
    return events.join(named, (F.col(key) == F.col("_key")) & begun & open_still, "left").drop("_key", "_from", "_to")
