"""Hour-of-week profiles of (client, antenna) pairs.

A profile has one row per pair with both ids present and one column per
hour-of-week slot.  Two weightings are offered:

* ``pair_total`` (the published profiles): every slot in which the pair was
  seen holds the pair's total number of events, other slots 0;
* ``slot_count``: every slot holds the pair's number of events in that slot.

Both keep a pair's slots in a compact form while they are put together, and
make the 168 columns at the end, row by row: a wide row for every pair would
not fit the memory of a task.  The map side combines raw events before anything
is shuffled.  All 168 slots are named up front, so no extra job discovers them
and unused slots still get their column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobiscope.functions.weekhours import SLOT_LABELS, slot_alias, slot_ident, week_hour_domain

PAIR = ["clientid", "antennaid"]
PAIR_TOTAL = "pair_total"
SLOT_COUNT = "slot_count"
# Slots kept as bits of one number; three of them make a week.
_BITS = 56
USED_SLOTS = [f"used{n}" for n in range(len(SLOT_LABELS) // _BITS)]


def slot_counts(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Events per (keys, weekhour) for rows whose keys are all non-null."""
    keys = PAIR if keys is None else keys
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return events.where(present).groupBy(*keys, "weekhour").agg(F.count(F.lit(1)).alias("events"))


def pivot_slots(counts: DataFrame, keys: list[str], value: str = "events") -> DataFrame:
    """One row per key with the 168 slot columns (named by label), 0 when absent.

    A key's counts are gathered as a map of the slots it has and only widened at the end.
    """
    packed = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("weekhour", value))).alias("_counts"))
    slots = [f"CAST(coalesce(try_element_at(_counts, '{s}'), 0) AS BIGINT) AS {slot_ident(s)}" for s in SLOT_LABELS]
    return packed.selectExpr(*[f"`{k}`" for k in keys], *slots)


def pair_slots(events: DataFrame) -> DataFrame:
    """One row per pair: its number of events (``pair_events``) and the slots it used, as bits of ``USED_SLOTS``."""
    slot = "((CAST(substring(weekhour, 1, 1) AS INT) - 1) * 24 + CAST(substring(weekhour, 3, 2) AS INT))"
    used = [F.expr(f"bit_or(CASE WHEN _slot div {_BITS} = {n} THEN shiftleft(1L, _slot % {_BITS}) ELSE 0L END) AS {c}") for n, c in enumerate(USED_SLOTS)]
    present = events.where(F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull()).select(*PAIR, F.expr(slot).alias("_slot"))
    return present.groupBy(*PAIR).agg(F.count("_slot").alias("pair_events"), *used)


def slot_totals_sql() -> list[str]:
    """SQL text of the 168 slot values of a ``pair_slots`` row: the pair's events in every slot it used, else 0."""
    return [f"CASE WHEN ({USED_SLOTS[i // _BITS]} & {1 << i % _BITS}L) <> 0 THEN pair_events ELSE 0L END" for i in range(len(SLOT_LABELS))]


def _pair_totals(events: DataFrame) -> DataFrame:
    """One row per pair with its events in every slot it used.

    The used slots are bits of three numbers, so a pair takes little memory until its row is widened.
    """
    return pair_slots(events).selectExpr(*PAIR, *[f"{value} AS {slot_ident(s)}" for s, value in zip(SLOT_LABELS, slot_totals_sql())])


def week_hour_profile(events: DataFrame, weight: str = PAIR_TOTAL) -> DataFrame:
    """Profiles with slot columns named '1-00' .. '7-23' (bigint, never null)."""
    if weight not in (PAIR_TOTAL, SLOT_COUNT):
        raise ValueError(f"unknown weight {weight!r}")
    return _pair_totals(events) if weight == PAIR_TOTAL else pivot_slots(slot_counts(events), PAIR)


def with_sql_slot_names(profiles: DataFrame) -> DataFrame:
    """Rename slot columns '1-00' -> 'h1_00' for SQL-friendly results."""
    return profiles.selectExpr(
        *[f"{slot_ident(c)} AS {slot_alias(c)}" if c in SLOT_LABELS else f"`{c}`" for c in profiles.columns]
    )


def domain_counts(spark: SparkSession, events: DataFrame) -> DataFrame:
    """All 168 slots with their number of events (0 where none falls).

    Events are counted per slot first (map-side combined to at most 168 rows per
    task); the counts then meet the fixed 168-row domain.
    """
    per_slot = events.groupBy(F.col("weekhour").alias("allweekhour")).agg(F.count(F.lit(1)).alias("events"))
    return (
        week_hour_domain(spark)
        .join(per_slot, "allweekhour", "left")
        .select("allweekhour", "dayofweek", "hour", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
    )


def densify(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Every event with its slot, plus one null-keyed row per slot no event uses.

    The unused slots are found from the 168 per-slot counts, then appended; the
    events themselves are never shuffled.
    """
    used = events.select(F.col("weekhour").alias("allweekhour")).distinct()
    unused = (
        week_hour_domain(spark)
        .join(used, "allweekhour", "left_anti")
        .select(
            "allweekhour",
            F.lit(None).cast("string").alias("clientid"),
            F.lit(None).cast("string").alias("antennaid"),
        )
    )
    rows = events.select(F.col("weekhour").alias("allweekhour"), "clientid", "antennaid")
    return rows.unionByName(unused)


def pair_event_count(events: DataFrame) -> DataFrame:
    """Every event with its pair's total number of events (nulls group together).

    Counts are aggregated per pair (map-side combined) and joined back, instead
    of a window that would sort every raw event of a pair in one task.  The join
    uses null-safe equality so null ids pair up.
    """
    counts = events.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pair_count"))
    e = events.alias("e")
    c = counts.alias("c")
    cond = F.col("e.clientid").eqNullSafe(F.col("c.clientid")) & F.col("e.antennaid").eqNullSafe(F.col("c.antennaid"))
    return e.join(c, cond, "inner").select(
        "e.clientid", "e.antennaid", "e.date", "e.time", "e.weekhour", F.col("c.pair_count").cast("bigint")
    )


def normalized_shares(counts: DataFrame) -> DataFrame:
    """Per (pair, slot) share of the pair's week; a pair's shares sum to 1."""
    totals = counts.groupBy(*PAIR).agg(F.sum("events").alias("total"))
    return counts.join(totals, PAIR).select(
        *PAIR, "weekhour", (F.col("events") / F.col("total")).alias("share")
    )
