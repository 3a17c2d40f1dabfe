"""Toxicity scores by a small convolutional network over hashed words, trained in numpy.

Words are hashed into a table of embeddings.  Filters one, two and three words
wide run over the whole text, the largest response of each is kept, and a
logistic unit weighs these.  Thresholds by language come on top of the score,
which itself never sees the language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.llm.labels import held_out, training_rows
from mobiscope.llm.store import early_filters, stored

BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Documents scoring at least this are toxic where no language is considered.
THRESHOLD = 0.5
#: Toxic labels that a language needs for a threshold of its own.
LEAST_TOXIC = 10
_GAPS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_BATCH = 64


def word_buckets(text: str | None) -> np.ndarray:
    """The hashed words of ``text`` in lower case, ending in blanks (bucket 0) as wide as the widest filter."""
    tokens = (text or "").lower().encode("utf-8", "surrogatepass").translate(_GAPS).split()
    return np.array([zlib.crc32(w) % (BUCKETS - 1) + 1 for w in tokens] + [0] * max(WIDTHS), np.int32)


@dataclass
class ToxicityModel:
    """Embeddings, filters by width (words, embedding, filter), and output weights with the bias last."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray

    def pooled(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each text, where it starts, and the joined words."""
        flat = np.concatenate(texts)
        starts = np.cumsum([0, *map(len, texts)])
        vectors, best, where = self.embeddings[flat], [], []
        for bank in self.filters:
            response = vectors @ bank[0]
            for k in range(1, len(bank)):
                response[:-k] += vectors[k:] @ bank[k]
            # Windows must not reach into the next text.
            ends = starts[1:, None] - 1 - np.arange(len(bank) - 1)
            response[ends.ravel()] = -np.inf
            at = np.array([a + response[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
            where.append(at)
            best.append(response[at, np.arange(FILTERS)])
        return np.hstack(best), np.hstack(where), flat

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        out = [self.pooled(texts[i : i + _BATCH])[0] @ self.output[:-1] + self.output[-1] for i in range(0, len(texts), _BATCH)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30))) if out else np.zeros(0)


def _start(texts: list[np.ndarray], y: np.ndarray, random: np.random.Generator) -> ToxicityModel:
    """A model whose first embedding value is how much more often a word stands in toxic texts than chance explains."""
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(texts, y):
        seen[int(label), np.unique(words)] += 1
    totals = np.array([max(1, (y == 0).sum()), max(1, (y == 1).sum())])
    rate = seen.sum(axis=0) / totals.sum()
    lean = (seen[1] - totals[1] * rate) / np.sqrt(totals[1] * rate * (1 - rate) + 3)
    embeddings = random.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] = np.clip(lean / 4, -1, 3)
    embeddings[0] = 0
    filters = [random.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for bank in filters:
        bank[:, 0] += 1 / len(bank)
    return ToxicityModel(embeddings, filters, np.append(np.full(len(WIDTHS) * FILTERS, 0.2), -2.0))


def train(texts: list[np.ndarray], y: np.ndarray, weight: np.ndarray, epochs: int = 20, rate: float = 0.1, seed: int = 5) -> ToxicityModel:
    """Fit by Adagrad on the weighted logistic loss; only the words behind each largest response learn.

    Half of the texts set the embeddings' start and the other half train the
    network, so words seen once cannot give their text's label away.
    """
    random = np.random.default_rng(seed)
    first = random.random(len(texts)) < 0.5
    model = _start([t for t, f in zip(texts, first) if f], y[first], random)
    rest = np.flatnonzero(~first)
    slots = [np.full_like(a, 1e-2) for a in (model.embeddings, *model.filters, model.output)]

    def step(array: np.ndarray, slot: np.ndarray, at, gradient: np.ndarray) -> None:
        slot[at] += gradient**2
        array[at] -= rate * gradient / np.sqrt(slot[at])

    for _ in range(epochs):
        order = random.permutation(rest)
        for i in range(0, len(order), _BATCH):
            rows = order[i : i + _BATCH]
            best, where, flat = model.pooled([texts[r] for r in rows])
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(best @ model.output[:-1] + model.output[-1], -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * model.output[:-1]
            moved = np.zeros((0,), np.int64), np.zeros((0, SIZE), np.float32)
            for n, bank in enumerate(model.filters):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                change = np.zeros_like(bank)
                for k in range(len(bank)):
                    words = flat[where[:, own] + k]
                    change[k] = np.einsum("rfs,rf->sf", model.embeddings[words], back[:, own])
                    pull = back[:, own, None] * bank[k].T
                    moved = np.append(moved[0], words.ravel()), np.vstack([moved[1], pull.reshape(-1, SIZE)])
                step(bank, slots[n + 1], slice(None), change)
            step(model.output, slots[-1], slice(None), np.append(error @ best, error.sum()))
            words, inverse = np.unique(moved[0], return_inverse=True)
            total = np.zeros((len(words), SIZE), np.float32)
            np.add.at(total, inverse, moved[1])
            total[words == 0] = 0
            step(model.embeddings, slots[0], words, total)
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, fit_rows: int = 6_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row of ``docs``.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) teaches the model, from at most
    about ``fit_rows`` documents of each label that are not held out; these
    are read whole into the driver, where the network is trained.  Without
    labelled rows every score is 0.5.  Null and empty texts are scored like
    any other; columns besides ``doc_id`` and ``text`` play no part.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sample = training_rows(texts, labels, "toxic", fit_rows).select("doc_id", "text", "y", "weight")
    with early_filters(docs.sparkSession):
        sample = stored(sample, "toxicity-sample")
    known = sorted(((row.doc_id, row.y, row.weight, word_buckets(row.text)) for row in sample.toLocalIterator()), key=lambda row: row[:3])
    parts = None
    if known:
        y, weight = (np.array([row[i] for row in known]) for i in (1, 2))
        model = train([row[3] for row in known], y, weight / weight.mean())
        parts = model.embeddings, model.filters, model.output
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value) if shared.value else None
        for batch in batches:
            words = [word_buckets(t.as_py()) for t in batch.column(1)]
            scores = model.score(words).astype(float) if model else np.full(len(words), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return texts.mapInArrow(scored, "doc_id long, score double")


def for_thresholds(doc_id: Column) -> Column:
    """Whether a document's label sets thresholds; the network never learns from these, one in ten."""
    return F.pmod(F.xxhash64(doc_id.cast("long"), F.lit("threshold")), F.lit(10)) == 0


def language_thresholds(scores: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang`` and ``threshold``: the score from which calling documents toxic gives the best F1 on labels not held out.

    Of equal ones the threshold nearest to ``THRESHOLD`` counts, and a language
    with fewer than ``LEAST_TOXIC`` toxic labels has ``THRESHOLD`` itself.
    """
    known = training_rows(scores.join(docs.select("doc_id", "lang"), "doc_id"), labels, "toxic", 1 << 40)
    bins = known.groupBy("lang", (F.floor(F.col("score") * 100) / 100).alias("threshold")).agg(F.sum("y").alias("toxic"), F.count("*").alias("n"))
    down, everything = Window.partitionBy("lang").orderBy(F.col("threshold").desc()), Window.partitionBy("lang")
    f1 = 2 * F.sum("toxic").over(down) / (F.sum("n").over(down) + F.sum("toxic").over(everything))
    best = F.max_by("threshold", F.struct("f1", -F.abs(F.col("threshold") - THRESHOLD), "threshold"))
    found = bins.withColumn("f1", f1).groupBy("lang").agg(best.alias("best"), F.sum("toxic").alias("toxic"))
    return found.select("lang", F.when(F.col("toxic") >= LEAST_TOXIC, F.col("best")).otherwise(THRESHOLD).alias("threshold"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: score, verdicts at one threshold and at its language's, and whether its label was held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    apart = F.coalesce(for_thresholds(F.col("doc_id")), F.lit(False))
    scores = stored(toxicity_scores(docs, labels.where(~apart)), "toxicity")
    thresholds = stored(language_thresholds(scores, docs, labels.where(apart)), "thresholds").withColumnRenamed("lang", "of_lang")
    langs = docs.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    rows = scores.join(langs, scores["doc_id"].eqNullSafe(langs["doc_id"])).drop(langs["doc_id"]).join(thresholds, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    return rows.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= F.coalesce("threshold", F.lit(THRESHOLD))).cast("int").alias("predicted_for_language"),
    )
