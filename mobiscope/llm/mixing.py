"""Mixing sources to target weights by capped water-filling.

A source never takes more than a number of epochs of its own size.  What its
weight would give it beyond that is shared among the others by their weights,
until no source is above its cap.  Whole epochs repeat every document; the rest
of a target is met by a seeded choice of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.llm.store import stored
from mobiscope.llm.text import BLANK_GAP, words

#: Weights dealt to sources in order of name, over and over.
WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the corpus.
TOTAL_EPOCHS = 1.5
MOST_EPOCHS = 2.0
#: Documents with over one part in so many of their source's words are weighed one by one.
SLICES = 100
_BINS_SHIFT = 48


def weighted_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``weight``: names by code point, null last, take ``weights`` in turn."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))


def water_fill(sources: DataFrame, total_epochs: float = TOTAL_EPOCHS, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``sources`` with ``target``: the share of each, at most ``most_epochs`` times its size.

    Sources reach their caps in order of cap by weight.  One is capped if the
    level it would get, once those before it are full, is above its cap.
    """
    cap = F.col("source_size") * F.lit(most_epochs)
    order = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_first())
    before, onward, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    total = F.sum("source_size").over(all_rows) * total_epochs
    left = total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    filled = sources.withColumn("total", total).withColumn("full", cap / F.col("weight") <= left / F.sum("weight").over(onward))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_rows)
    level = (F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), cap)).over(all_rows), F.lit(0.0))) / free
    return filled.withColumn("target", F.when(F.col("full"), cap).otherwise(F.least(cap, F.col("weight") * level))).drop("total", "full")


def _large_taken(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``places`` of its large documents that take one more epoch, and the ``words`` left for the others.

    Large are those with over ``1 / SLICES`` of their source's words; there are
    fewer than ``SLICES``, so they fit one row.  In the seeded order such a
    document is taken if it still fits, and passed over if not.  Where too few
    words stand in smaller ones, the document passed over that comes closest to
    the rest is taken too.
    """
    large = rows.where(F.col("size") * SLICES > F.col("source_size")).groupBy("source", "place").agg(F.sum("size").alias("size"))
    lists = targets.join(large.groupBy(F.col("source").alias("of_source")).agg(F.array_sort(F.collect_list(F.struct("place", "size"))).alias("large")), F.col("source").eqNullSafe(F.col("of_source")), "left")
    lists = lists.select(F.col("source").alias("of_source"), "extra", F.coalesce("large", F.array().cast("array<struct<place:bigint,size:bigint>>")).alias("large"))
    lists = stored(lists, "large-documents")
    small = rows.where(F.col("size") * SLICES <= F.col("source_size")).join(lists, F.col("source").eqNullSafe(F.col("of_source")))
    before = F.size(F.filter("large", lambda x: x["place"] < F.col("place")))
    sums = small.groupBy("source", before.alias("after")).agg(F.sum("size").alias("size")).groupBy("source").agg(F.collect_list(F.struct("after", "size")).alias("small"))
    both = lists.join(sums, F.col("of_source").eqNullSafe(F.col("source")), "left")
    total = lambda items, keep=lambda x: F.lit(True): F.aggregate(F.filter(items, keep), F.lit(0).cast("long"), lambda a, x: a + x["size"])
    small_words = F.coalesce(total(F.col("small")), F.lit(0))
    # Each step adds a document's place and words to those taken if all before it leave room for it.
    nothing = F.struct(F.array().cast("array<bigint>").alias("places"), F.lit(0).cast("long").alias("words"))

    def fitted(taken: Column, doc: Column) -> Column:
        earlier = F.aggregate(
            F.coalesce("small", F.array().cast("array<struct<after:int,size:bigint>>")),
            F.lit(0).cast("long"),
            lambda a, x: a + F.when(x["after"] <= F.size(F.filter("large", lambda y: y["place"] < doc["place"])), x["size"]).otherwise(0),
        )
        more = F.struct(F.concat(taken["places"], F.array(doc["place"])).alias("places"), (taken["words"] + doc["size"]).alias("words"))
        return F.when(taken["words"] + earlier + doc["size"] <= F.col("extra"), more).otherwise(taken)

    both = both.select("of_source", "extra", "large", small_words.alias("small_words"), F.aggregate("large", nothing, fitted).alias("taken"))
    gap = F.col("extra") - F.col("taken.words") - F.col("small_words")
    passed = F.filter("large", lambda x: ~F.array_contains("taken.places", x["place"]))
    closest = F.array_min(F.transform(passed, lambda x: F.struct(F.abs(gap - x["size"]).alias("miss"), x["place"].alias("place"))))
    last = F.when((gap > 0) & (closest["miss"] < gap), F.array(closest["place"])).otherwise(F.array().cast("array<bigint>"))
    words = F.when(gap >= 0, F.lit(None)).otherwise(F.col("extra") - F.col("taken.words"))
    return both.select("of_source", F.concat("taken.places", last).alias("places"), words.alias("words"))


def _cutoffs(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``source`` and ``last``: small documents up to this place in the seeded order take one more epoch.

    ``words`` says how many words they may have together, null for all.  Sizes are
    summed by slices of the order first; only the slice in which a source
    reaches its words is looked at row by row.
    """
    rows = rows.where(F.col("size") * SLICES <= F.col("source_size"))
    slices = rows.groupBy("source", F.shiftright("place", _BINS_SHIFT).alias("slice")).agg(F.sum("size").alias("size"))
    slices = slices.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("slice")))
    same = F.col("source").eqNullSafe(F.col("of_source"))
    limits = words.where(F.col("words").isNotNull()).select("of_source", "words")
    crossing = slices.join(limits, same).where("upto - size < words and upto >= words").select("of_source", "slice", (F.col("words") - F.col("upto") + F.col("size")).alias("words"))
    inside = rows.join(crossing, same & (F.shiftright("place", _BINS_SHIFT) == F.col("slice")))
    inside = inside.groupBy("source", "slice", "place").agg(F.sum("size").alias("size"), F.first("words").alias("words"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    fits = inside.withColumn("fits", upto - F.col("size") / 2 <= F.col("words"))
    floor = F.shiftleft(F.first("slice"), _BINS_SHIFT) - 1
    return fits.groupBy("source").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), floor).alias("last"))


def epochs_taken(docs: DataFrame, size: Column, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``: how often the mix takes each row.

    ``docs`` has ``doc_id``, ``source`` and ``text_hash``.  Rows without a source
    form a source of their own.  Rows without words and empty sources change
    nothing.  All documents of a source stand in one seeded order, the same on
    every run, and take one more epoch while they fit its target.  A source of
    many documents ends up within half a small one of its target; one of a few
    large documents comes as near as these allow.  Rows alike in id and text
    count as one document here.
    """
    rows = stored(docs.select("source", "doc_id", "text_hash", size.cast("long").alias("size")), "sizes")
    targets = water_fill(weighted_sources(rows)).withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = stored(targets.withColumn("extra", F.col("target") - F.floor("epochs") * F.col("source_size")), "targets")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 2)
    known = targets.select(F.col("source").alias("known_source"), "source_size")
    placed = rows.join(known, F.col("source").eqNullSafe(F.col("known_source"))).select("source", "size", "source_size", place.alias("place"))
    large = stored(_large_taken(placed, targets), "large-taken")
    cutoffs = _cutoffs(placed, large).select(F.col("source").alias("cut_source"), "last")
    plan = targets.join(large, F.col("source").eqNullSafe(F.col("of_source"))).join(cutoffs, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    last = F.when(F.col("words").isNull(), F.lit((1 << 63) - 1)).otherwise(F.coalesce("last", F.lit(-1)))
    plan = stored(plan.select(F.col("source").alias("plan_source"), "source_size", "target", F.floor("epochs").alias("whole"), "places", last.alias("last")), "mix")
    planned = docs.withColumn("size", size.cast("long")).join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    more = F.when(F.col("size") * SLICES > F.col("source_size"), F.array_contains("places", place)).otherwise(place <= F.col("last"))
    return planned.withColumn("repeats", F.col("whole") + more.cast("long")).drop("plan_source", "whole", "last", "places")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    sized = stored(docs.select("doc_id", "source", F.size(words(F.col("text"), BLANK_GAP)).cast("long").alias("words"), F.xxhash64("text").alias("text_hash")), "word-counts")
    mixed = epochs_taken(sized, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` in the mix: each row as many times as the mix takes it, columns unchanged."""
    size = F.size(words(F.col("text"), BLANK_GAP))
    rows = docs.select("doc_id", "source", size.alias("words"), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    copies = F.when(F.col("repeats") > 0, F.sequence(F.lit(1), F.col("repeats").cast("int")))
    return epochs_taken(rows, F.col("words")).select("row", F.explode(copies)).select("row.*")
