"""Quality scores: random Fourier features of document statistics, ridge regression, isotonic calibration.

Each text is reduced to a few statistics (letter case, symbols, word lengths,
repetition, compressibility).  Random Fourier features of these approximate a
Gaussian kernel; the ridge weights come from normal equations summed over
partitions, and isotonic regression turns the raw values into probabilities.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.llm.labels import held_out, training_rows
from mobiscope.llm.store import stored

#: Documents scoring less are of low quality.
THRESHOLD = 0.3
_SYMBOLS = (b"!", b"|", b"*%$#&@~^=+<>{}[]\\_", b".,;:?'\"()-", b"0123456789", b"\n")
_FIT_ROWS = 20_000
_BINS = 2_000
#: Labelled documents of each value from which a model is fitted at most, about.
FIT_LABELS = 200_000


def statistics(text: str | None) -> list[float]:
    """The statistics of one text; null counts as empty, and an empty text has all zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    tokens = raw.split()
    if not tokens:
        return [0.0] * 18
    n, count = len(tokens), len(raw)
    by_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    seen = Counter(tokens)
    lines = Counter(line for line in raw.split(b"\n") if line)
    sizes = np.fromiter(map(len, tokens), np.int64, n)
    again = sum(a == b for a, b in zip(tokens, tokens[1:]))
    pairs = len(set(zip(tokens, tokens[2:]))) if n > 2 else n
    return [
        math.log1p(n),
        float(by_byte[65:91].sum()) / count,
        float(by_byte[97:123].sum()) / count,
        float(by_byte[128:].sum()) / count,
        *(math.sqrt(float(by_byte[list(group)].sum()) / n) for group in _SYMBOLS),
        len(seen) / math.sqrt(n),
        math.sqrt(max(seen.values()) / n),
        math.sqrt(again / n),
        pairs / n,
        float(sizes.mean()),
        float(sizes.std()),
        1 - len(lines) / max(1, sum(lines.values())),
        len(zlib.compress(raw, 1)) / (count + 20),
    ]


def with_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """``doc_id``, the array ``stats`` and the columns ``kept`` of every row."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats, *batch.columns[2:]], ["doc_id", "stats", *kept])

    schema = ", ".join(["doc_id long, stats array<double>", *(f"{name} {docs.schema[name].dataType.simpleString()}" for name in kept)])
    return docs.select(F.col("doc_id").cast("long"), "text", *kept).mapInArrow(measured, schema)


@dataclass
class QualityModel:
    """Scaling of the statistics, random features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.hstack([np.cos(z @ self.waves + self.phases), z, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -1, 2)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.steps, self.values), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(rows: DataFrame, features: int = 384, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit a model to ``stats`` and ``y``; one row in five, by hash of ``doc_id``, serves calibration only.

    Every task sums its part of the normal equations; the driver adds up one
    fixed-size matrix per ``_FIT_ROWS`` rows.  Without rows every score is 0.5.
    """
    rows = stored(rows.select("doc_id", "stats", "y", "weight"), "labelled-statistics")
    size = len(statistics("a"))
    moments = rows.agg(F.count("*"), *[f(F.get("stats", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    random = np.random.default_rng(seed)
    waves, phases = random.normal(size=(size, features)) / width, random.uniform(0, 2 * np.pi, features)
    total = features + size + 1
    if not moments[0]:
        return QualityModel(np.zeros(size), np.ones(size), waves, phases, np.zeros(total), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array(moments[1 : size + 1]), np.array(moments[size + 1 :])
    model = QualityModel(mean, np.where(scale > 0, scale, 1), waves, phases, np.zeros(total), np.zeros(1), np.zeros(1))
    for_calibration = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normal = np.zeros((total, total + 1))
        for batch in batches:
            z = model.features(_matrix(batch.column("stats")))
            weighted = z * batch.column("weight").to_numpy()[:, None]
            normal += weighted.T @ np.column_stack([z, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([normal.tobytes()])], ["part"])

    parts = rows.where(~for_calibration).repartition(math.ceil(moments[0] / _FIT_ROWS)).mapInArrow(equations, "part binary")
    normal = sum(np.frombuffer(row.part).reshape(total, total + 1) for row in parts.toLocalIterator())
    model.weights = np.linalg.solve(normal[:, :-1] + ridge * max(1.0, normal[-1, -2]) * np.eye(total) / 10, normal[:, -1])

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.round(model.raw(_matrix(batch.column("stats"))) * _BINS) / _BINS
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("y"), batch.column("weight")], ["raw", "y", "weight"])

    bins = rows.where(for_calibration).mapInArrow(valued, "raw double, y double, weight double").groupBy("raw")
    bins = bins.agg((F.sum(F.col("y") * F.col("weight")) / F.sum("weight")).alias("label"), F.sum("weight").alias("n"))
    if bins.isEmpty():
        model.steps, model.values = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        return model
    curve = IsotonicRegression(featuresCol="raw", weightCol="n").fit(bins)
    model.steps, model.values = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_LABELS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row of ``docs``.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) teaches the model, from at most
    about ``fit_rows`` documents of each label that are not held out.  Null and empty texts
    are scored like any other; columns besides ``doc_id`` and ``text`` play no
    part.
    """
    stats = stored(with_statistics(docs), "statistics")
    model = fit(training_rows(stats, labels, "quality", fit_rows))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = pa.array(model.score(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), score], ["doc_id", "score"])

    return stats.mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: score, verdict at ``THRESHOLD`` and whether its label was held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality_scores(docs, labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_LABELS) -> DataFrame:
    """``docs`` without the rows whose score is below ``THRESHOLD``.

    The model is fitted first, then whole rows are scored and filtered where
    they are read: nothing but labels and statistics moves between tasks.  The
    text alone decides, so repeated and missing ids are no obstacle.
    """
    known = training_rows(docs.select(F.col("doc_id").cast("long"), "text"), labels, "quality", fit_rows, sent=True)
    model, text = fit(with_statistics(known, "y", "weight")), docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                stats = np.array([statistics(t.as_py()) for t in batch.column(text)])
                yield batch.filter(pa.array(model.score(stats) >= THRESHOLD))

    return docs.mapInArrow(kept, docs.schema)
