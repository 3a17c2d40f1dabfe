"""Queries without reference SQL, checked against brute force, error bounds
and the laws their results must obey, over the sf0.001 tables."""
from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mobiscope.functions.weekhours import SLOT_LABELS, slot_alias
from mobiscope.plans import analytics, runs, segmentation


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _valid_events(path: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{path}/event_feed.parquet")
    shape = df["date"].str.fullmatch(r"\d{2}/\d{2}/\d{4}-([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}", na=False)
    day = pd.to_datetime(df["date"].str.slice(0, 10), format="%d/%m/%Y", errors="coerce")
    df = df[shape & day.notna()].copy()
    df["weekhour"] = (day[df.index].dt.dayofweek + 1).astype(str) + "-" + df["date"].str.slice(11, 13)
    return df


def test_week_hour_profile_brute_force(spark, small):
    ev = _valid_events(small).dropna(subset=["clientid", "antennaid"])
    totals = ev.groupby(["clientid", "antennaid"]).size()
    seen = ev.groupby(["clientid", "antennaid", "weekhour"]).size()
    got = analytics.week_hour_profile(spark, small).toPandas().set_index(["clientid", "antennaid"])
    assert list(got.columns) == [slot_alias(s) for s in SLOT_LABELS]
    assert len(got) == len(totals)
    for (c, a), total in totals.items():
        row = got.loc[(c, a)]
        for s in SLOT_LABELS:
            assert row[slot_alias(s)] == (total if (c, a, s) in seen.index else 0)


def _inside(x, y, ring):
    n, crossings = len(ring), 0
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        if (ax < x) != (bx < x) and ay + (x - ax) * (by - ay) / (bx - ax) < y:
            crossings += 1
    return crossings % 2 == 1


def test_clean_cities_and_antennas_brute_force(spark, small):
    cities = runs.clean_cities(spark, small).toPandas()
    assert cities["cityid"].notna().all() and cities["cityid"].is_unique
    raw = pd.read_parquet(f"{small}/city_feed.parquet")
    raw = raw[~((raw.cityname == "CityName") & (raw.population == "Population"))]
    assert len(cities) == len(raw.drop(columns=["src_file", "line_no"]).drop_duplicates())
    antennas = runs.clean_antennas(spark, small).toPandas().merge(cities[["cityid", "cityname"]], on="cityid")
    lines = pd.read_parquet(f"{small}/antenna_feed.parquet")
    lines = lines[lines.antennaid != "AntennaId"]
    num = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*"
    expected = []
    for r in lines.itertuples():
        if not (isinstance(r.x, str) and isinstance(r.y, str) and pd.Series([r.x, r.y]).str.fullmatch(num).all()):
            continue
        x, y = float(r.x), float(r.y)
        for c in cities.itertuples():
            ring = [(getattr(c, f"lon{i}"), getattr(c, f"lat{i}")) for i in range(1, 6)]
            if any(v is None or (isinstance(v, float) and math.isnan(v)) for p in ring for v in p):
                continue
            if _inside(x, y, ring):
                expected.append((r.antennaid, x, y, c.cityname))
    got = sorted(zip(antennas.antennaid, antennas.x, antennas.y, antennas.cityname))
    assert got == sorted(expected)


def test_sketches_within_bounds(spark, small):
    exact = {(r.cityname, r.date): r.clients for r in analytics.city_daily_active_clients(spark, small).collect()}
    approx = {(r.cityname, r.date): r.clients_estimate for r in analytics.city_daily_active_clients_approx(spark, small).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= (2 if v < 100 else 0.15 * v)
    ev = _valid_events(small)
    ev = ev[ev.antennaid.notna()]
    per_site = ev.groupby("antennaid")["clientid"].nunique()
    est = {r.antennaid: r.clients_estimate for r in analytics.antenna_distinct_clients_approx(spark, small).collect()}
    assert set(est) == set(per_site.index)
    for a, v in per_site.items():
        assert abs(est[a] - v) <= (2 if v < 100 else 0.15 * v)
    n = len(ev)
    counts = ev.groupby("antennaid").size()
    heavy = {r.antennaid: r.events_estimate for r in analytics.heavy_hitter_antennas_approx(spark, small).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(heavy)
    assert all(counts[a] >= 0.009 * n and abs(heavy[a] - counts[a]) <= 0.001 * n for a in heavy)


def test_quantiles_rank_law(spark, small):
    rows = analytics.client_event_count_quantiles_approx(spark, small).collect()
    assert rows
    sites = analytics.antenna_latest_position(spark, small).select("antennaid", F.explode("located_in").alias("cityname"))
    ev = spark.createDataFrame(_valid_events(small)[["clientid", "antennaid"]].dropna(subset=["clientid"]))
    per = ev.join(sites, "antennaid").groupBy("cityname", "clientid").count().toPandas()
    for r in rows:
        values = np.sort(per[per.cityname == r.cityname]["count"].to_numpy())
        assert r.clients == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def _nearest_law(features: np.ndarray, labels: np.ndarray, centres: np.ndarray) -> None:
    d = ((features[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    own = d[np.arange(len(labels)), labels]
    assert np.all(own <= best + 1e-6 * np.maximum(1.0, best))


def test_segment_laws(spark, small, scratch_dir):
    root = f"{scratch_dir}/wh"
    summary = {r.prediction: (r.members, r.sse) for r in segmentation.train_segments(spark, small, root).collect()}
    profiles = spark.read.parquet(f"{root}/profiles").toPandas()
    assert sum(m for m, _ in summary.values()) == len(profiles)
    assert spark.read.parquet(f"{root}/model_summary").first().training_rows == len(profiles)
    centres_df = segmentation.segment_centers(spark, small, root).toPandas()
    assert len(centres_df) == 336
    feats = profiles[SLOT_LABELS].to_numpy(dtype=float)
    assert (centres_df.value >= 0).all() and (centres_df.value <= feats.max()).all()
    centres = np.array([centres_df[centres_df.cluster == k].set_index("weekhour").loc[SLOT_LABELS, "value"] for k in (0, 1)])
    scored = segmentation.predict_segments(spark, small, root).toPandas()
    _nearest_law(scored[SLOT_LABELS].to_numpy(dtype=float), scored.prediction.to_numpy(), centres)
    for k, (members, sse) in summary.items():
        mine = feats[scored.prediction.to_numpy() == k]
        assert len(mine) == members
        assert abs(((mine - centres[k]) ** 2).sum() - sse) <= 1e-6 * max(1.0, sse)
    trip = segmentation.model_roundtrip(spark, small, root).toPandas()
    assert len(trip) == 336 and (trip.saved == trip.loaded).all()
    demo = segmentation.segment_demographics(spark, small, root).toPandas()
    assert demo.profiles.sum() == len(scored)
    mix = segmentation.segment_city_mix(spark, small, root).toPandas()
    assert set(mix.prediction) <= {0, 1} and (mix.clients <= mix.profiles).all()


def test_other_segmentations_follow_nearest_centre(spark, small, scratch_dir):
    from mobiscope import segments as sg

    root = f"{scratch_dir}/wh"
    pred = segmentation.antenna_segments(spark, small, root).toPandas()
    model = sg.load(f"{root}/model_antennas")
    load = analytics.antenna_week_hour_load(spark, small)
    feats = sg.pivot_shares(load, "antennaid").toPandas().set_index("antennaid").loc[pred.antennaid, SLOT_LABELS]
    _nearest_law(feats.to_numpy(), pred.prediction.to_numpy(), np.array([c for c in model.clusterCenters()]))
    cities = segmentation.city_week_hour_segments(spark, small, root).toPandas()
    model = sg.load(f"{root}/model_cities")
    act = analytics.city_week_hour_activity(spark, small)
    shares = sg.pivot_shares(act, "cityname", normalise=True).toPandas().set_index("cityname").loc[cities.cityname, SLOT_LABELS]
    assert np.allclose(shares.sum(axis=1), 1.0)
    _nearest_law(shares.to_numpy(), cities.prediction.to_numpy(), np.array([c for c in model.clusterCenters()]))
    counts = segmentation.train_segments_slot_count(spark, small, root).toPandas()
    model = sg.load(f"{root}/model_slot_count")
    prof = spark.read.parquet(f"{root}/profiles_slot_count").toPandas().set_index(["clientid", "antennaid"])
    feats = prof.loc[list(zip(counts.clientid, counts.antennaid)), SLOT_LABELS].to_numpy(dtype=float)
    _nearest_law(feats, counts.prediction.to_numpy(), np.array([c for c in model.clusterCenters()]))


def test_rolling_reach_from_stored_summaries(spark, small):
    found = {(r.cityname, r.date): (r.week_clients, r.total_clients) for r in runs.city_rolling_reach_approx(spark, small).collect()}
    sites = analytics.antenna_latest_position(spark, small).select("antennaid", F.explode("located_in").alias("cityname")).toPandas()
    seen = _valid_events(small)[["clientid", "antennaid", "date"]].dropna().merge(sites, on="antennaid")
    seen["day"] = pd.to_datetime(seen["date"].str[:10], format="%d/%m/%Y")
    exact = {}
    for city, rows in seen.groupby("cityname"):
        for day in rows.day.unique():
            upto = rows[rows.day <= day]
            week = upto[upto.day > day - pd.Timedelta(days=7)]
            exact[city, day.strftime("%d/%m/%Y")] = week.clientid.nunique(), upto.clientid.nunique()
    assert set(found) == set(exact)
    for key, counts in exact.items():
        assert all(abs(a - b) <= (2 if b < 100 else 0.15 * b) for a, b in zip(found[key], counts))
