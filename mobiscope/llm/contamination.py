"""Benchmark passages in training documents, found by winnowed fingerprints.

Of every ``WINDOW`` consecutive word 6-grams the smallest hash is kept, on both
sides, so a shared span of ``SPAN`` words always shares a fingerprint.  Texts
and items that meet in a fingerprint are compared word by word along its
diagonal, which finds every shared span and drops chance meetings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.llm.store import early_filters, stored
from mobiscope.llm.text import ascii_lower, run_hash, word_hashes, words

#: A document word counts as hit inside this many consecutive words of an item.
SPAN = 13
GRAM = 6
WINDOW = SPAN - GRAM + 1
#: A document is contaminated if at least one word in this many is hit.
CLEAN_WORDS_PER_HIT = 20
#: Places in which hashes of short items leave a mark.
MARKS = 1 << 16


def _grams(hashes: Column, length: int) -> Column:
    first = F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0)))
    return F.transform(first, lambda _, i: run_hash(hashes, i, length))


def _minima(grams: Column) -> Column:
    """The distinct smallest hashes of every window of ``WINDOW`` grams."""
    first = F.slice(grams, 1, F.greatest(F.size(grams) - (WINDOW - 1), F.lit(0)))
    return F.array_distinct(F.transform(first, lambda _, i: F.array_min(F.slice(grams, i + 1, WINDOW))))


def _items(benchmark: DataFrame) -> DataFrame:
    """Items with words: folded words, span length (all words of a short item) and fingerprints with their places."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.transform(words(F.col("text")), ascii_lower).alias("item_words"))
    items = items.where(F.size("item_words") > 0).distinct()
    items = items.withColumn("hashes", F.transform("item_words", lambda w: F.xxhash64(w))).withColumn("grams", _grams(F.col("hashes"), GRAM))
    minima = _minima(F.col("grams"))
    placed = F.filter(
        F.transform("grams", lambda g, i: F.struct(g.alias("print"), i.alias("at"))), lambda x: F.array_contains(F.col("minima"), x["print"])
    )
    whole = F.array(F.struct(F.reduce("hashes", F.lit(0).cast("long"), lambda a, h: F.xxhash64(a, h)).alias("print"), F.lit(0).alias("at")))
    return items.withColumn("minima", minima).select(
        "item_id", "item_words", F.least(F.size("item_words"), F.lit(SPAN)).alias("span"), F.when(F.size("item_words") < SPAN, whole).otherwise(placed).alias("prints")
    )


def _short_runs(hashes: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, made as for a short item."""
    first = F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0)))
    chain = lambda i: reduce(lambda a, k: F.xxhash64(a, F.get(hashes, i + k)), range(length), F.lit(0).cast("long"))
    return F.transform(first, lambda _, i: chain(i))


def _marked(index: DataFrame) -> Callable[[Column], Column]:
    """A test for hashes that short items may have: it passes all of theirs and few others.

    Only one byte for each of ``MARKS`` places reaches the driver and the tasks,
    however many items there are.
    """
    place = lambda print_: F.pmod(print_, F.lit(MARKS)).cast("int")
    used = {row[0] for row in index.where(F.col("item_size") < SPAN).select(place(F.col("print"))).distinct().collect()}
    marks = F.lit(bytes(i in used for i in range(MARKS)))
    return lambda print_: F.substring(marks, place(print_) + 1, 1) == F.lit(b"\x01")


def _covered(starts: DataFrame) -> DataFrame:
    """Words inside any of the spans (``start``, ``span``) of each text."""
    before = Window.partitionBy("text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = starts.select("text_key", "start", (F.col("start") + F.col("span")).alias("end")).distinct()
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    return spans.select("text_key", fresh.alias("fresh")).groupBy("text_key").agg(F.sum("fresh").alias("n_hit"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each row of ``docs`` stands in items of ``benchmark``.

    Returns ``doc_id``, ``text_key`` (digest of the text), ``n_words``,
    ``n_hit`` (words inside a shared span of ``SPAN`` words, or inside a whole
    shorter item), ``items`` (ids of the items hit, sorted as text) and
    ``contaminated``.  Null and empty texts have no words; items without words
    are ignored; an item without an id marks words but is not listed.  Equal
    texts are compared once.
    """
    items = stored(_items(benchmark), "benchmark-items")
    index = items.select(F.xxhash64("item_id", "item_words").alias("item"), F.size("item_words").alias("item_size"), F.explode("prints").alias("p"))
    index = stored(index.select("item", "item_size", "p.print", "p.at"), "benchmark-prints")
    marked = _marked(index)
    short = sorted(row.span for row in items.where(F.size("item_words") < SPAN).select("span").distinct().collect())

    texts = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"))
    hashed = texts.select("doc_id", "text_key", word_hashes(words(F.col("text"))).alias("hashes")).withColumn("grams", _grams(F.col("hashes"), GRAM))
    prints = F.flatten(F.array(_minima(F.col("grams")), *[F.array_distinct(F.filter(_short_runs(F.col("hashes"), n), marked)) for n in short]))
    prepared = stored(hashed.select("doc_id", "text_key", F.size("hashes").cast("long").alias("n_words"), prints.alias("prints")), "fingerprints")

    met = prepared.select("text_key", F.explode("prints").alias("print")).join(index, "print", "left_semi").select("text_key").distinct()
    met = stored(met, "meetings")
    with early_filters(docs.sparkSession):
        own = stored(texts.join(met.where(F.length("text_key") > 0), "text_key").select("text_key", "text").distinct(), "met-texts")

    # Every place of a known hash says where the item's first word would stand.
    hashes = own.select("text_key", word_hashes(words(F.col("text"))).alias("hashes"))
    places = lambda runs: hashes.select("text_key", F.posexplode(runs).alias("place", "print"))
    placed = reduce(DataFrame.union, [places(_short_runs(F.col("hashes"), n)).where(marked(F.col("print"))) for n in short], places(_grams(F.col("hashes"), GRAM)))
    lines = placed.join(index, "print").select("text_key", "item", "item_size", (F.col("place") - F.col("at")).alias("offset")).distinct()
    lines = lines.groupBy("text_key").agg(F.collect_list(F.struct("item", "item_size", "offset")).alias("lines"))

    # Only the words beside an item travel on, so a very long text is split into words once and never shuffled as such.
    own = own.join(lines, "text_key").select("text_key", "lines", F.transform(words(F.col("text")), ascii_lower).alias("doc_words"))
    beside = lambda x: F.slice("doc_words", F.greatest(x["offset"], F.lit(0)) + 1, x["item_size"])
    pieces = own.select("text_key", F.explode(F.transform("lines", lambda x: F.struct(x["item"].alias("item"), x["offset"].alias("offset"), beside(x).alias("piece")))).alias("p"))
    known = items.withColumn("item", F.xxhash64("item_id", "item_words")).select("item", "item_id", "item_words", "span")
    pairs = pieces.select("text_key", "p.*").join(known, "item")
    span, before = F.col("span"), F.least("offset", F.lit(0))
    inner = F.sequence(F.lit(0), F.size("item_words") - span)
    same = lambda k: (before + k >= 0) & (F.slice("piece", F.greatest(before + k, F.lit(0)) + 1, span) == F.slice("item_words", k + 1, span))
    starts = F.transform(F.filter(inner, same), lambda k: F.col("offset") + k)
    spans = stored(pairs.select("text_key", "item_id", "span", F.explode(starts).alias("start")), "shared-spans")

    listed = spans.groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    found = stored(_covered(spans).join(listed, "text_key"), "contamination")
    joined = prepared.select("doc_id", "text_key", "n_words").join(found, "text_key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items_hit = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), items_hit.alias("items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * CLEAN_WORDS_PER_HIT >= F.col("n_words"))
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``benchmark`` contaminates."""
    dirty = stored(contamination(docs, benchmark).where("contaminated").select("text_key").distinct(), "contaminated-texts")
    return docs.join(dirty, F.md5(F.coalesce(docs["text"], F.lit("")).cast("binary")) == dirty["text_key"], "left_anti")
