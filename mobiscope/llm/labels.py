"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.store import stored

_STEPS = 1 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: crc32 of its id as text is a multiple of 5 (false without an id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_rows(rows: DataFrame, labels: DataFrame, label: str, most: int, sent: bool = False) -> DataFrame:
    """``rows`` that have a 0/1 ``label`` and are not held out, with the label as double ``y``.

    A document labelled several times has the value most of its labels have, 1
    on a tie; null labels do not count.  Of more than about ``most`` rows with
    one value a sample by the hash of ``doc_id`` is used, the same on every
    run; ``weight`` says how many labelled rows each one stands for.  ``sent``
    sends these labels, which ``most`` bounds, to the rows instead of shuffling both.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id")
    known = known.agg((F.avg(label) >= 0.5).cast("double").alias("y"))
    counts = {row.y: row["count"] for row in known.groupBy("y").count().collect()}
    share = {y: min(1.0, most / max(1, counts.get(y, 0))) for y in (0.0, 1.0)}
    used = F.when(F.col("y") == 1, share[1.0]).otherwise(share[0.0])
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < used * _STEPS).withColumn("weight", 1 / used)
    known = stored(known, "known-labels").where("weight > 0")
    return rows.join(F.broadcast(known) if sent else known, "doc_id")
