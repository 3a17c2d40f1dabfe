import random

from pyspark.sql import functions as F

from mobiscope import segments as sg
from mobiscope.functions.weekhours import SLOT_LABELS


def _planted(spark, n=60):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        night = i % 2 == 0
        slots = [0] * 168
        for j in range(168):
            hour = j % 24
            busy = (hour >= 20 or hour <= 7) if night else (9 <= hour <= 17 and j < 120)
            slots[j] = rng.randint(20, 30) if busy else rng.randint(0, 1)
        rows.append((f"C{i:03d}", "A", *slots))
    schema = "clientid string, antennaid string, " + ", ".join(f"`{s}` bigint" for s in SLOT_LABELS)
    return spark.createDataFrame(rows, schema)


def test_planted_groups_and_laws(spark, scratch_dir):
    profiles = _planted(spark)
    features = sg.with_features(profiles)
    model = sg.fit(features, 2, seed=11)
    scored = model.transform(features)
    labels = {r.clientid: r.prediction for r in scored.select("clientid", "prediction").collect()}
    even = {labels[c] for c in labels if int(c[1:]) % 2 == 0}
    odd = {labels[c] for c in labels if int(c[1:]) % 2 == 1}
    assert len(even) == 1 and len(odd) == 1 and even != odd
    summary = {r.prediction: (r.members, r.sse) for r in sg.cluster_summary(scored, model).collect()}
    assert sum(m for m, _ in summary.values()) == 60
    assert abs(sum(s for _, s in summary.values()) - model.summary.trainingCost) < 1e-6 * max(1.0, model.summary.trainingCost)
    sg.save(model, f"{scratch_dir}/model")
    sg.save(model, f"{scratch_dir}/model")
    loaded = sg.load(f"{scratch_dir}/model")
    assert [c.tolist() for c in loaded.clusterCenters()] == [c.tolist() for c in model.clusterCenters()]
    again = loaded.transform(features).select("clientid", F.col("prediction").alias("p2"))
    assert scored.join(again, "clientid").where(F.col("prediction") != F.col("p2")).count() == 0
    centres = sg.centers_table(spark, model)
    assert centres.count() == 336


def test_pivot_shares_rows_sum_to_one(spark):
    counts = spark.createDataFrame([("X", "1-00", 3), ("X", "7-23", 1), ("Y", "2-05", 5)], "city string, weekhour string, events long")
    shares = sg.pivot_shares(counts, "city", normalise=True)
    sums = {r.city: r.s for r in shares.select("city", F.expr("aggregate(array(" + ", ".join(f"`{s}`" for s in SLOT_LABELS) + "), 0D, (a, v) -> a + v)").alias("s")).collect()}
    assert abs(sums["X"] - 1) < 1e-12 and abs(sums["Y"] - 1) < 1e-12
