"""The 168-slot hour-of-week domain.

A slot label is the ISO weekday digit, a dash and the two-digit hour, from
``1-00`` (Monday midnight) to ``7-23`` (Sunday 23:00).  Stored profile tables
name their slot columns by the label itself; query results use the SQL-friendly
``h1_00`` form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS_PER_WEEK = 168

# Slot labels in domain order: weekday-major, then hour.
SLOT_LABELS: list[str] = [f"{d}-{h:02d}" for d in range(1, 8) for h in range(24)]


def slot_alias(label: str) -> str:
    """SQL-friendly column name of a slot: '1-00' -> 'h1_00'."""
    return "h" + label.replace("-", "_")


def slot_ident(label: str) -> str:
    """The back-quoted SQL identifier of a slot column named by its label."""
    return f"`{label}`"


def slot_array_sql(cast: str | None = None) -> str:
    """SQL text of an array of the 168 slot columns in domain order.

    Wide projections are written as SQL text: one expression string for the
    JVM to parse instead of hundreds of separate column objects.
    """
    items = [slot_ident(s) if cast is None else f"CAST({slot_ident(s)} AS {cast})" for s in SLOT_LABELS]
    return "array(" + ", ".join(items) + ")"


def week_hour_domain(spark: SparkSession) -> DataFrame:
    """The 168 slots as a table: allweekhour, dayofweek, hour."""
    n = F.col("id").cast("int")
    dayofweek = (F.floor(n / 24) + 1).cast("int")
    hour = (n % 24).cast("int")
    return spark.range(SLOTS_PER_WEEK, numPartitions=1).select(
        F.format_string("%d-%02d", dayofweek, hour).alias("allweekhour"),
        dayofweek.alias("dayofweek"),
        hour.alias("hour"),
    )
