"""Passages that repeat across a corpus, by a sparse suffix array.

Only suffixes that start at minimisers are kept: the smallest hash of every
``WINDOW`` neighbouring word groups.  One of the first ``WINDOW`` words of every
passage of ``PASSAGE`` words starts a kept suffix with ``DEPTH`` words left.

Suffixes are sorted by (a hash of) these words and the words on both sides, and
neighbours are compared.  Where all agree, the match reaches as far as both sides
do.  Elsewhere the best partner need not be the neighbour: such a suffix is
extended to each passage of ``PASSAGE`` words around it, and equal ones are a match.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.llm.store import stored

PASSAGE = 50
WINDOW = 9
DEPTH = PASSAGE - WINDOW + 1
GROUP = 5
_SIDE = WINDOW - 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SIDES = ["left_near", "left_far", "right_near", "right_far"]
_SUFFIXES = "key long, doc_id long, start int, " + ", ".join(f"{c} long" for c in _SIDES)
_FOUND = "passage long, doc_id long, start int, size int, other_id long, settled boolean"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def suffixes(text: str | None) -> tuple[np.ndarray, ...] | None:
    """Hash of the first words, start, and the eight words before and after these (16 bits each, nearest first) of every kept suffix."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    n = len(tokens)
    if n < DEPTH:
        return None
    words = _mixed(np.fromiter(map(zlib.crc32, tokens), np.uint64, n) + _BASE)
    powers, backs = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)])) for b in (_BASE, _BACK))
    sums = np.concatenate([[np.uint64(0)], np.add.accumulate(words * powers[:n])])
    runs = lambda size, at: _mixed((sums[at + size] - sums[at]) * backs[at])
    groups = runs(GROUP, np.arange(n - GROUP + 1))
    least = np.lib.stride_tricks.sliding_window_view(groups, WINDOW).argmin(axis=1)
    starts = np.unique(least + np.arange(len(least)))
    starts = starts[starts + DEPTH <= n]
    blank = np.zeros(_SIDE, np.uint16)
    around = np.concatenate([blank, (words >> np.uint64(48)).astype(np.uint16) | np.uint16(1), blank])
    side = np.arange(_SIDE)
    left, right = (np.ascontiguousarray(around[starts[:, None] + at]).view(np.int64) for at in (_SIDE - 1 - side, _SIDE + DEPTH + side))
    return runs(DEPTH, starts).view(np.int64), starts.astype(np.int32), *left.T, *right.T


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "doc_id", "start", *_SIDES]
    for batch in batches:
        ids = batch.column(0).to_pylist()
        found = [(i, s) for i, t in zip(ids, batch.column(1)) if (s := suffixes(t.as_py())) is not None]
        for at in range(0, len(found), 256):
            part = found[at : at + 256]
            key, start, *sides = (np.concatenate([s[k] for _, s in part]) for k in range(2 + len(_SIDES)))
            owner = pa.array(np.repeat([i for i, _ in part], [len(s[0]) for _, s in part]), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(key), owner, pa.array(start), *map(pa.array, sides)], names)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What sorted suffixes share with their neighbours.  The last two rows wait for the next batch."""
    held = None
    for batch in batches:
        if len(batch):
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            first = held is None or len(held[0]) == 1
            rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            yield from _matches(rows, first, False)
            held = [c[-2:] for c in rows]
    if held is not None:
        yield from _matches(held, len(held[0]) == 1, True)


def _matches(rows: list[np.ndarray], first: bool, last: bool) -> Iterator[pa.RecordBatch]:
    """Matches of all rows with two known neighbours, and of the ``first`` and ``last`` row of the task."""
    key, doc, start, *sides = rows
    same = key[1:] == key[:-1]
    twins = np.logical_and.reduce([same, *(c[1:] == c[:-1] for c in sides)])
    none = np.array([False])
    before, after = np.concatenate([none, twins]), np.concatenate([twins, none])
    edge = np.zeros(len(key), bool)
    edge[0], edge[-1] = first, last
    due = np.ones(len(key), bool)
    due[0], due[-1] = first, last
    left, right = (np.ascontiguousarray(np.stack(s, axis=1)).view(np.uint16) for s in (sides[:2], sides[2:]))
    lefts, rights = (left > 0).sum(axis=1), (right > 0).sum(axis=1)

    at = np.flatnonzero(due & (before | after) & (lefts + rights >= _SIDE))
    mates = doc[np.where(before[at] & ((doc[at - 1] != doc[at]) | ~after[at]), at - 1, np.minimum(at + 1, len(key) - 1))]
    yield _batch(np.zeros(len(at), np.int64), doc[at], start[at] - lefts[at], DEPTH + lefts[at] + rights[at], mates, True)

    # One suffix stands for all its twins; those at the task's ends may have partners in other tasks.
    at = np.flatnonzero(due & (edge | (~before & (np.concatenate([none, same]) | np.concatenate([same, none])))))
    left_runs, right_runs = _running(left[at]), _running(right[at])
    for k in range(_SIDE + 1):
        whole = (lefts[at] >= k) & (rights[at] >= _SIDE - k)
        passage = _mixed(_mixed(key[at].view(np.uint64) + left_runs[k]) + right_runs[_SIDE - k] * _BASE + np.uint64(k))
        own = at[whole]
        yield _batch(passage[whole].view(np.int64), doc[own], start[own] - k, np.full(len(own), PASSAGE), doc[own], False)


def _running(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first 0, 1, 2 ... words of each row."""
    sums = [np.zeros(len(words), np.uint64)]
    for word in words.T:
        sums.append(_mixed(sums[-1] * _BASE + word.astype(np.uint64) + np.uint64(1)))
    return sums


def _batch(passage: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray, mate: np.ndarray, settled: bool) -> pa.RecordBatch:
    columns = [passage, doc, start.astype(np.int32), size.astype(np.int32), mate, np.full(len(doc), settled)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["passage", "doc_id", "start", "size", "other_id", "settled"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` that stand in the corpus more than once.

    Returns ``doc_id``, ``first_word`` (from 0, words between white space, A-Z
    lowered), ``n_words`` and ``other_id``, a document that shares part of it
    (the same one if it repeats itself).  A passage is a stretch of words in
    which every word belongs to ``PASSAGE`` words that stand elsewhere, too.  Null, empty and short
    texts and rows without an id have none; repeated rows repeat their text.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    array = rows.mapInArrow(_kept, _SUFFIXES)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", *_SIDES, "doc_id", "start"]
    found = array.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = stored(found.mapInArrow(_compared, _FOUND), "neighbours")

    open_ones = found.where("not settled")
    met = open_ones.groupBy("passage").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("n > 1")
    partner = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    extended = open_ones.join(met, "passage").select("doc_id", "start", "size", partner.alias("other_id"))
    spans = found.where("settled").select("doc_id", "start", "size", "other_id").union(extended)
    spans = spans.groupBy("doc_id", "start").agg(F.max("size").alias("size"), F.min("other_id").alias("low"), F.max("other_id").alias("high"))

    order = Window.partitionBy("doc_id").orderBy("start")
    reach = F.max(F.col("start") + F.col("size")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("fresh", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int")).withColumn("passage", F.sum("fresh").over(order))
    joined = islands.groupBy("doc_id", "passage").agg(
        F.min("start").alias("first_word"), F.max(F.col("start") + F.col("size")).alias("end"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    other = F.when(F.col("low") != F.col("doc_id"), F.col("low")).otherwise(F.col("high"))
    return joined.select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), other.alias("other_id"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
