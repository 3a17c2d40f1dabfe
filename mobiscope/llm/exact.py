"""Exact de-duplication as a stateful stream.

Documents arrive as files.  The stream keeps one entry per digest of the
normalised text on the executors' disks and never forgets one: how many rows
had it, the id of the row to keep, and the file and row where its text lies.
The texts of rows that hit a known digest are then read at these places and
compared in full, so a digest shared by different texts splits its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.llm.store import early_filters, stored
from mobiscope.llm.text import BLANK_GAP
from mobiscope.session import new_run_root

_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANK_GAP, "")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def _rows(source: DataFrame, digest) -> DataFrame:
    """Digest, length, id and place of every row, with its normalised text."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("nth"))
    length = F.length(F.coalesce("text", F.lit(""))).cast("long")
    rows = source.select(F.col("doc_id").cast("long"), length.alias("length"), place.alias("place"), normalised(F.col("text")).alias("plain"))
    return rows.withColumn("digest", digest(F.col("plain")))


def _best() -> Column:
    """The row to keep: most code points, then smallest id, then first place; rows without an id last."""
    order = F.struct("length", F.coalesce(-F.col("doc_id"), F.lit(-(1 << 63))).alias("low_id"), F.col("place.file").alias("file"), F.col("place.nth").alias("nth"))
    return F.max(F.struct(order.alias("order"), "doc_id", "place"))


def ingest(spark: SparkSession, path: str, root: str, digest=text_digest, files_per_batch: int = 1000) -> DataFrame:
    """Take the Parquet files of ``path`` not taken before into the state under ``root``; return all entries.

    Entries have ``digest``, ``n`` and ``best``.  Every micro-batch adds the
    rows of its files to the state and writes the entries it changed under its
    own number, so a repeated batch replaces its earlier output.
    """
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKS)
    # Else every partition reserves megabytes of disk for logs of a few kilobytes.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    exactly = f"{path[:-1]}[{path[-1]}]"  # as a pattern, a path may also be a single file
    # Else files dated a week before the newest one taken would be skipped.
    arriving = session.readStream.schema(schema).options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d").parquet(exactly)
    entries = _rows(arriving, digest).groupBy("digest").agg(F.count("*").alias("n"), _best().alias("best"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/entries/batch={batch}")

    query = entries.writeStream.outputMode("update").option("checkpointLocation", f"{root}/stream").trigger(availableNow=True).foreachBatch(write).start()
    query.awaitTermination()
    known = spark.read.parquet(f"{root}/entries")
    return known.groupBy("digest").agg(F.max("n").alias("n"), F.max_by("best", "n").alias("best"))


def exact_duplicates(spark: SparkSession, path: str, root: str, digest=text_digest) -> DataFrame:
    """Group every row of the Parquet table at ``path`` with the rows of equal normalised text.

    Returns ``doc_id``, ``keep_id`` (the row that stays), ``group_size``,
    ``kept`` and ``digest``.  Rows are told apart by their place in the files,
    so repeated and missing ids are no obstacle: of a group exactly one row is
    kept.  An empty table gives an empty result.
    """
    entries = stored(ingest(spark, path, root, digest), "digests")
    placed = stored(_rows(spark.read.parquet(path), digest).drop("plain"), "places")
    hits = entries.where("n > 1").select("digest", "n", F.col("best.place").alias("keeper"))
    hits = stored(placed.join(hits, "digest").withColumn("spot", F.xxhash64("place.file", "place.nth")), "hits")
    source = spark.read.parquet(path).select(F.col("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("nth"))
    at_place = (F.xxhash64("file", "nth") == F.col("spot")) & (F.col("file") == F.col("place.file")) & (F.col("nth") == F.col("place.nth"))
    with early_filters(spark):
        found = source.join(hits.where("n > 1"), at_place)
        texts = stored(found.select("digest", "keeper", "place", "doc_id", "length", normalised(F.col("text")).alias("plain")), "hit-texts")
    keepers = texts.where("place = keeper").select("digest", F.col("plain").alias("kept_plain"))
    other = stored(texts.join(keepers, "digest").where("plain != kept_plain").drop("kept_plain"), "collisions")
    split = other.groupBy("digest", "plain").agg(F.count("*").alias("n"), _best().alias("best"))
    moved = other.join(split, ["digest", "plain"]).select("place", F.col("n").alias("own_n"), F.col("best").alias("own_best"))
    lost = other.groupBy("digest").agg(F.count("*").alias("lost"))
    groups = entries.join(lost, "digest", "left").select("digest", (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n"), "best")
    grouped = placed.join(groups, "digest").join(moved, "place", "left") if not other.isEmpty() else placed.join(groups, "digest").withColumns(
        {"own_n": F.lit(None).cast("long"), "own_best": F.lit(None).cast(groups.schema["best"].dataType)}
    )
    best = F.coalesce("own_best", "best")
    return grouped.select(
        "doc_id", best["doc_id"].alias("keep_id"), F.coalesce("own_n", "n").alias("group_size"), (best["place"] == F.col("place")).alias("kept"), "digest"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate group of every document."""
    found = exact_duplicates(spark, f"{data_dir}/documents.parquet", new_run_root(spark, "exact-duplicates"))
    return found.withColumnRenamed("digest", "text_sha256")
