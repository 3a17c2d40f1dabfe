"""k-means segmentation of hour-of-week profiles with Spark MLlib.

Features are the 168 slot values in domain order ('1-00' .. '7-23'), packed
into a dense vector by ``array_to_vector`` inside the JVM.  Fitting uses
MLlib's distributed k-means: each iteration ships the k centres to the tasks
and brings back k partial sums, so only O(k x 168) numbers cross the network
whatever the number of profiles.  Labels are arbitrary; laws about them
compare memberships, not numbers.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.functions.weekhours import SLOT_LABELS, slot_array_sql, slot_ident

DEFAULT_K = 2
DEFAULT_SEED = 42
MAX_ITER = 20
TOLERANCE = 1e-4
INIT_STEPS = 2
FEATURES = "features"
# Every iteration of a fit reads a part of the vectors in one task.
ROWS_PER_PART = 100_000


def with_features(profiles: DataFrame) -> DataFrame:
    """Add the feature vector built from the slot columns (named by label)."""
    return profiles.withColumn(FEATURES, array_to_vector(F.expr(slot_array_sql("DOUBLE"))))


def kmeans(k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> KMeans:
    """The estimator: Euclidean k-means||, 2 init steps, 20 iterations, tol 1e-4."""
    return KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
        initMode="k-means||",
        initSteps=INIT_STEPS,
        distanceMeasure="euclidean",
        featuresCol=FEATURES,
        predictionCol="prediction",
    )


def compact(features: DataFrame) -> DataFrame:
    """The feature vectors alone, without their zeros where that is shorter."""
    sized = VectorSizeHint(inputCol=FEATURES, size=len(SLOT_LABELS), handleInvalid="optimistic").transform(features.select(FEATURES))
    return VectorAssembler(inputCols=[FEATURES], outputCol="_compact").transform(sized).select(F.col("_compact").alias(FEATURES))


def in_small_parts(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` in parts of about ``ROWS_PER_PART`` rows.

    Slots are stored so densely that one part of a large table holds millions of
    profiles.  A table with few ``rows`` for every core stays as it is.
    """
    parts = -(-rows // ROWS_PER_PART)
    return vectors.repartition(parts, F.rand(0)) if parts > vectors.sparkSession.sparkContext.defaultParallelism else vectors


def fit(features: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> KMeansModel:
    """Fitting keeps all vectors in memory; most pairs use a few slots only, so these are compacted."""
    return kmeans(k, seed).fit(in_small_parts(compact(features), features.count()))


def centers_table(spark: SparkSession, model: KMeansModel, value: str = "value") -> DataFrame:
    """One row per (cluster, weekhour) with the centre's coordinate (k x 168 rows)."""
    rows = [
        (i, label, float(v))
        for i, centre in enumerate(model.clusterCenters())
        for label, v in zip(SLOT_LABELS, centre.tolist())
    ]
    return spark.createDataFrame(rows, f"cluster int, weekhour string, {value} double")


def fit_summary(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """One row about a fit: k, training rows, training cost and iterations.

    Taken from the fit's own summary, so counting the training rows costs no
    extra pass over them.
    """
    summary = model.summary
    row = (len(model.clusterCenters()), int(sum(summary.clusterSizes)), float(summary.trainingCost), int(summary.numIter))
    return spark.createDataFrame([row], "k int, training_rows bigint, training_cost double, iterations int")


def squared_distance(model: KMeansModel) -> Column:
    """Squared distance of each scored row's features to its own centre.

    The k centres are a literal array of k x 168 numbers; everything else
    runs as array functions inside the JVM.
    """
    rows = ["array(" + ", ".join(f"CAST({float(v)!r} AS DOUBLE)" for v in c.tolist()) + ")" for c in model.clusterCenters()]
    centres = F.expr("array(" + ", ".join(rows) + ")")
    own = F.element_at(centres, F.col("prediction") + 1)
    diffs = F.zip_with(vector_to_array(F.col(FEATURES)), own, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def cluster_summary(scored: DataFrame, model: KMeansModel) -> DataFrame:
    """prediction, members and sse (summed squared distance to the centre)."""
    return scored.groupBy(F.col("prediction").cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(squared_distance(model)).alias("sse"),
    )


def save(model: KMeansModel, path: str) -> None:
    """Save, replacing any model already stored at ``path``."""
    model.write().overwrite().save(path)


def load(path: str, spark: SparkSession | None = None) -> KMeansModel:
    """The model saved at ``path``, read by ``spark`` (the active session unless given)."""
    reader = KMeansModel.read()
    return (reader if spark is None else reader.session(spark)).load(path)


def predict(model: KMeansModel, features: DataFrame) -> DataFrame:
    """Features plus ``prediction`` (int), feature vector dropped."""
    return model.transform(features).withColumn("prediction", F.col("prediction").cast("int")).drop(FEATURES)


def pivot_shares(counts: DataFrame, key: str, slot: str = "weekhour", value: str = "events", normalise: bool = False) -> DataFrame:
    """One row per ``key`` with 168 slot columns from (key, slot, value) rows.

    With ``normalise`` each row is divided by its sum, so rows compare by
    shape rather than volume.  The pivot names the slots up front.
    """
    wide = counts.groupBy(key).pivot(slot, SLOT_LABELS).agg(F.sum(value))
    dense = wide.selectExpr(f"`{key}`", *[f"CAST(coalesce({slot_ident(s)}, 0) AS DOUBLE) AS {slot_ident(s)}" for s in SLOT_LABELS])
    if not normalise:
        return dense
    with_total = dense.withColumn("_total", F.expr(f"aggregate({slot_array_sql()}, 0D, (a, v) -> a + v)"))
    shares = [f"CASE WHEN _total > 0 THEN {slot_ident(s)} / _total ELSE 0D END AS {slot_ident(s)}" for s in SLOT_LABELS]
    return with_total.selectExpr(f"`{key}`", *shares)
