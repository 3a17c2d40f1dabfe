"""Segmentation jobs: train, score and describe k-means segments.

Profiles are trained from their stored table (written by the events load), so
a fit never re-runs the pivot, and each k-means iteration re-reads columnar
Parquet instead of a long lineage.  Models are saved with overwrite and loaded
back by path; scored profiles are stored as the predictions table
(``eventspredicted``: the profile columns plus ``prediction``).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope import segments as sg
from mobiscope.operators import events as ev
from mobiscope.operators import profiles as pr
from mobiscope.plans import analytics, jobs
from mobiscope.plans.inputs import FeedSet
from mobiscope.sources import feeds
from mobiscope.sources.warehouse import Warehouse

K_SWEEP = range(2, 9)
TRANSITION_SCHEMA = "segment_before int, segment_after int, clients bigint, share double"


def stored_profiles(wh: Warehouse, data_dir: str, weight: str = pr.PAIR_TOTAL) -> DataFrame:
    """The profiles table of ``wh``; built from the event feed when missing."""
    table = "profiles" if weight == pr.PAIR_TOTAL else "profiles_slot_count"
    if not wh.exists(table):
        events = ev.clean_events(feeds.read_feed(wh.spark, data_dir, feeds.EVENTS))
        wh.write(pr.week_hour_profile(events, weight), table)
    return wh.read(table)


def train(wh: Warehouse, profiles: DataFrame, k: int = sg.DEFAULT_K, seed: int = sg.DEFAULT_SEED, model_name: str = "model"):
    """Fit on ``profiles``, save the model (overwrite) and its centres; return
    the model and the scored features."""
    features = sg.with_features(profiles)
    model = sg.fit(features, k, seed)
    sg.save(model, wh.path(model_name))
    wh.write(sg.centers_table(wh.spark, model), f"{model_name}_centers", files=1)
    wh.write(sg.fit_summary(wh.spark, model), f"{model_name}_summary", files=1)
    return model, model.transform(features)


def train_segments(spark: SparkSession, data_dir: str, root: str, k: int = sg.DEFAULT_K, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Fit two-cluster k-means on every stored profile and save the model.

    Returns one row per cluster: prediction, members and sse.
    """
    wh = Warehouse(spark, root)
    profiles = stored_profiles(wh, data_dir)
    model, scored = train(wh, profiles, k, seed)
    return sg.cluster_summary(scored, model)


def segment_centers(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """The saved model's centres, one value per (cluster, weekhour)."""
    wh = Warehouse(spark, root)
    if not wh.exists("model/metadata"):
        train(wh, stored_profiles(wh, data_dir), seed=seed)
    return sg.centers_table(spark, sg.load(wh.path("model")))


def model_roundtrip(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Train, save over any earlier model, load in a new session; centres before and after."""
    wh = Warehouse(spark, root)
    model, _ = train(wh, stored_profiles(wh, data_dir), seed=seed)
    sg.save(model, wh.path("model"))
    loaded = sg.load(wh.path("model"), spark.newSession())
    saved = sg.centers_table(spark, model, "saved")
    after = sg.centers_table(spark, loaded, "loaded")
    return saved.join(after, ["cluster", "weekhour"]).select("cluster", "weekhour", "saved", "loaded")


def predict_segments(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Score every stored profile with the saved model and store the
    predictions table: the 170 profile columns plus ``prediction``."""
    wh = Warehouse(spark, root)
    profiles = stored_profiles(wh, data_dir)
    if not wh.exists("model/metadata"):
        train(wh, profiles, seed=seed)
    model = sg.load(wh.path("model"))
    scored = sg.predict(model, sg.with_features(profiles))
    return wh.write(scored.selectExpr(*[f"`{c}`" for c in profiles.columns], "prediction"), "eventspredicted")


def load_and_train(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Load all four feeds, then train on the profiles that load wrote."""
    jobs.load_all(spark, data_dir, root)
    return train_segments(spark, data_dir, root, seed=seed)


def load_and_predict(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Load all four feeds, then score the new profiles with the saved model
    (trained first when the root holds none) and store the predictions."""
    jobs.load_all(spark, data_dir, root)
    return predict_segments(spark, data_dir, root, seed=seed)


def train_segments_slot_count(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Fit two-cluster k-means on per-hour-count profiles and label each one."""
    wh = Warehouse(spark, root)
    profiles = stored_profiles(wh, data_dir, pr.SLOT_COUNT)
    _, scored = train(wh, profiles, seed=seed, model_name="model_slot_count")
    return scored.select("clientid", "antennaid", F.col("prediction").cast("int"))


def segment_k_sweep(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Fit k = 2..8 on the profiles; report each fit's total squared distance
    (its training cost) and iterations, to choose k by the elbow.

    A k above the number of different profiles has no fit and no row.
    """
    wh = Warehouse(spark, root)
    features = sg.with_features(stored_profiles(wh, data_dir)).select(sg.FEATURES)
    different = features.select(F.xxhash64(vector_to_array(sg.FEATURES))).distinct().limit(max(K_SWEEP)).count()
    rows = []
    for k in [k for k in K_SWEEP if k <= different]:
        model = sg.fit(features, k, seed)
        rows.append((k, float(model.summary.trainingCost), int(model.summary.numIter)))
    return spark.createDataFrame(rows, "k int, sse double, iterations int")


def segment_demographics(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Profiles and distinct clients per (prediction, socioeconomic level).

    A profile's level comes from its client's newest feed line.
    """
    predictions = predict_segments(spark, data_dir, root, seed).select("clientid", "prediction")
    levels = FeedSet(spark, data_dir).latest_clients.select("clientid", "socioeconomiclevel")
    return (
        predictions.join(levels, "clientid", "left")
        .groupBy("prediction", "socioeconomiclevel")
        .agg(F.count(F.lit(1)).alias("profiles"), F.count_distinct("clientid").alias("clients"))
    )


def segment_city_mix(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Profiles and distinct clients per (city, prediction), placing each
    profile in the cities of its antenna.

    Clients are told apart in parts of limited size, each holding all profiles
    of its clients.
    """
    predictions = predict_segments(spark, data_dir, root, seed).select("clientid", "antennaid", "prediction")
    parts = max(1, -(-predictions.count() // sg.ROWS_PER_PART))
    # Three columns of a wide table look small enough to be sent to every task, whatever their number of rows.
    located = predictions.join(FeedSet(spark, data_dir).site_cities.hint("merge"), "antennaid")
    return located.repartition(parts, "clientid").groupBy("cityname", "prediction").agg(
        F.count(F.lit(1)).alias("profiles"), F.count_distinct("clientid").alias("clients")
    )


def city_week_hour_segments(spark: SparkSession, data_dir: str, root: str, k: int = sg.DEFAULT_K, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Cluster cities by the shape of their week: each city's 168 slot event
    counts divided by their sum."""
    wh = Warehouse(spark, root)
    activity = analytics.city_week_hour_activity(spark, data_dir)
    # Stored first: the fit reads the features several times and scoring once more.
    shares = wh.write(sg.pivot_shares(activity, "cityname", normalise=True), "city_week_shares")
    features = sg.with_features(shares)
    model = sg.fit(features, k, seed)
    sg.save(model, wh.path("model_cities"))
    return sg.predict(model, features).select("cityname", "prediction")


def antenna_segments(spark: SparkSession, data_dir: str, root: str, k: int = sg.DEFAULT_K, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Cluster cell sites by their 168 per-slot event counts, unscaled."""
    wh = Warehouse(spark, root)
    load = analytics.antenna_week_hour_load(spark, data_dir)
    counts = wh.write(sg.pivot_shares(load, "antennaid"), "antenna_week_load")
    features = sg.with_features(counts)
    model = sg.fit(features, k, seed)
    sg.save(model, wh.path("model_antennas"))
    return sg.predict(model, features).select("antennaid", "prediction")


def segment_transition_rate(spark: SparkSession, data_dir: str, root: str, seed: int = sg.DEFAULT_SEED) -> DataFrame:
    """Subscribers by their segment in two runs: one fitted to the archived
    event files, the next to the pending ones.

    A subscriber's segment is that of the profile at its home site; those with
    a profile in only one run are left out.  Clusters of separate fits are
    matched by size of centre: segment 0 has the one with the smaller sum.
    """
    wh = Warehouse(spark, root)
    files = feeds.read_manifest(spark, data_dir).select(F.col("file_name").alias("src_file"), "zone")
    homes = analytics.client_home_antenna(spark, data_dir).select("clientid", F.col("home_antenna").alias("antennaid"))
    both = homes
    for zone, segment in ((feeds.ZONE_ARCHIVE, "segment_before"), (feeds.ZONE_INBOX, "segment_after")):
        lines = feeds.read_feed(spark, data_dir, feeds.EVENTS).join(files.where(F.col("zone") == zone), "src_file", "left_semi")
        profiles = wh.write(pr.week_hour_profile(ev.clean_events(lines)), f"profiles_{zone}")
        if profiles.isEmpty():
            return spark.createDataFrame([], TRANSITION_SCHEMA)
        model, scored = train(wh, profiles, seed=seed, model_name=f"model_{zone}")
        order = sorted(range(len(model.clusterCenters())), key=lambda i: float(model.clusterCenters()[i].sum()))
        ranked = F.array_position(F.array(*map(F.lit, order)), F.col("prediction")) - 1
        # Three columns of a wide table look small enough to be sent to every task, whatever their number of rows.
        both = both.join(scored.select(*pr.PAIR, ranked.cast("int").alias(segment)).hint("merge"), pr.PAIR)
    counts = both.groupBy("segment_before", "segment_after").agg(F.count("*").alias("clients"))
    return counts.withColumn("share", F.col("clients") / F.sum("clients").over(Window.partitionBy()))
