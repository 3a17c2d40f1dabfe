"""Forecasts, commuter regions, coverage and anonymous groups against plain versions on invented rows."""
from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from mobiscope.operators import anonymity, coverage, forecast, regions
from mobiscope.sources.warehouse import Warehouse

MONDAY = date(2026, 3, 23)


def test_forecast_beats_the_mean_and_looks_at_the_past_only(spark):
    pick = random.Random(5)
    rows = []
    for site in ("A1", "A2", "A3"):
        for day in range(-28, 14):
            for hour in range(24):
                busy = 3 if 8 <= hour <= 20 else 0.5
                count = sum(pick.random() < busy / 20 for _ in range(20))
                rows += [(site, MONDAY + timedelta(days=day), f"{day % 7 + 1}-{hour:02d}")] * count
    rows += [("new", MONDAY, "1-10"), (None, MONDAY - timedelta(days=1), "7-10"), ("one", MONDAY - timedelta(days=21), "1-00")]
    events = spark.createDataFrame(rows, "antennaid string, day date, weekhour string")
    found = forecast.week_forecast(events, MONDAY).collect()
    past = Counter((a, w) for a, d, w in rows if MONDAY - timedelta(days=21) <= d < MONDAY)
    coming = Counter((a, w) for a, d, w in rows if MONDAY <= d < MONDAY + timedelta(days=7))
    assert Counter(r.antennaid for r in found) == dict.fromkeys(["A1", "A2", "A3", "one"], 168)
    assert all(r.usual == pytest.approx(past[r.antennaid, r.weekhour] / 3) and r.actual == coming[r.antennaid, r.weekhour] for r in found)
    missed = lambda name: sum((r[name] - r.actual) ** 2 for r in found)
    assert missed("forecast") < 0.95 * missed("usual") and min(r.forecast for r in found) >= 0
    before = forecast.week_forecast(events.where(events.day < MONDAY), MONDAY).collect()
    told = lambda rows: {(r.antennaid, r.weekhour): pytest.approx(r.forecast) for r in rows}
    assert told(before) == {k: v.expected for k, v in told(found).items()}


def plain_regions(matrix: list[tuple[str, str, int]]) -> dict[str, tuple]:
    names = {n for h, w, _ in matrix for n in (h, w)}
    arrivals = {n: sum(c for h, w, c in matrix if w == n != h) for n in names}
    mains = {n: min(((-c, w) for h, w, c in matrix if h == n != w), default=(0, None))[1] for n in names}
    above = {n: m if m is not None and (-arrivals[m], m) < (-arrivals[n], n) else None for n, m in mains.items()}
    found = {}
    for name in names:
        at, depth = name, 0
        while above[at] is not None:
            at, depth = above[at], depth + 1
        found[name] = (arrivals[name], mains[name], at, depth)
    return found


def test_regions_follow_commuters_to_their_centre(spark, scratch_dir):
    pick = random.Random(2)
    chain = [(f"c{i:02d}", f"c{i + 1:02d}", i + 1) for i in range(13)]
    mixed = list({(f"m{pick.randint(0, 30)}", f"m{pick.randint(0, 30) ** 2 % 31}"): 0 for _ in range(90)})
    matrix = chain + [(h, w, pick.randint(1, 4)) for h, w in mixed] + [("alone", "alone", 5), ("Ñ", "Z", 1), ("Z", "Ñ", 1)]
    for i, rows in enumerate((matrix, [])):
        table = spark.createDataFrame(rows, "home_city string, work_city string, clients bigint")
        found = {r[0]: tuple(r[1:]) for r in regions.commuter_regions(Warehouse(spark, f"{scratch_dir}/{i}"), table).collect()}
        assert found == plain_regions(rows)
    assert plain_regions(matrix)["c00"][3] == 13


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (ax, ay), (bx, by) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((by - ay) / 2) ** 2 + math.cos(ay) * math.cos(by) * math.sin((bx - ax) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


def test_coverage_equals_a_search_over_all_sites(spark, scratch_dir):
    box = lambda name, x, y, size, i: (name, *[float(v) for p in ((x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y + size / 2)) for v in p], i)
    # Two shapes of one name overlap; one city lies at the date line, and one has a vertex that cannot be read.
    shapes = [box("Town", 0, 40, 1, 1), box("Town", 0.5, 40, 1, 2), box(None, 179, -60, 1, 3), ("Torn", None, *box("", 0, 0, 1, 0)[2:11], 4)]
    # With one edge along the diagonal of the squares, the centres on it are left out.
    shapes.append(("Slope", 10.0, 10.0, 12.0, 12.0, 12.0, 10.0, 11.0, 10.0, 10.5, 10.0, 5))
    columns = ", ".join(f"lon{i} double, lat{i} double" for i in range(1, 6))
    cities = spark.createDataFrame(shapes, f"cityname string, {columns}, cityid bigint")
    grid = lambda x, y, w, h: {(x + (i + 0.5) / 4, y + (j + 0.5) / 4) for i in range(w) for j in range(h)}
    points = {"Town": grid(0, 40, 6, 4), None: grid(179, -60, 4, 4), "Slope": {p for p in grid(10, 10, 8, 8) if p[1] < p[0]}}
    pick = random.Random(4)
    sites = [(pick.uniform(-1, 2), pick.uniform(39, 42)) for _ in range(40)] + [(-179.9, -59.5), (0.125, 40.125), (0.125, 40.125)]
    table = spark.createDataFrame(sites, "x double, y double")
    found = {r.cityname: r for r in coverage.coverage_gaps(Warehouse(spark, f"{scratch_dir}/a"), cities, table, squares=4).collect()}
    assert set(found) == set(points)
    for name, r in found.items():
        nearest = {p: min(km(p, s) for s in sites) for p in points[name]}
        assert r.points == len(nearest) and r.mean_km == pytest.approx(sum(nearest.values()) / len(nearest))
        assert r.farthest_km == pytest.approx(max(nearest.values())) == nearest[r.gap_x, r.gap_y]
    assert coverage.coverage_gaps(Warehouse(spark, f"{scratch_dir}/b"), cities, table.limit(0), squares=4).count() == 0


@pytest.mark.parametrize("task_rows", [100_000, 12])
def test_groups_hide_everyone_and_cannot_be_divided(spark, scratch_dir, task_rows):
    pick = random.Random(6)
    some = lambda *values: pick.choice(values)
    people = [(some(None, *range(20, 60)), some("F", "M", None), some("ES", "ES", "ES", "FR", "", None), some("single", "married"), some("low", "high")) for _ in range(400)]
    table = spark.createDataFrame(people, "age int, gender string, nationality string, civilstatus string, socioeconomiclevel string")
    groups = anonymity.anonymous_groups(Warehouse(spark, f"{scratch_dir}/a"), table, 10, task_rows).collect()
    low = lambda age: -1 if age is None else age
    inside = lambda p, g: low(g.age_min) <= low(p[0]) <= low(g.age_max) and all(v in g[c] for v, c in zip(p[1:], anonymity.TEXTS))
    members = [[p for p in people if inside(p, g)] for g in groups]
    assert sum(map(len, members)) == len(people) and len(groups) > 10
    for g, own in zip(groups, members):
        size = len(own)
        assert g.clients == size >= 10 and (g.age_min, g.age_max) == (min((p[0] for p in own), key=low), max((p[0] for p in own), key=low))
        for i, c in enumerate(anonymity.TEXTS, 1):
            counts = Counter(p[i] for p in own)
            assert g[c] == sorted(counts, key=lambda v: (v is not None, v or ""))
            assert not any(10 <= n <= size - 10 for n in counts.values())
        assert not any(10 <= sum(low(p[0]) <= limit for p in own) <= size - 10 for limit in range(-1, 60))
    assert anonymity.anonymous_groups(Warehouse(spark, f"{scratch_dir}/b"), table.limit(9)).count() == 0
