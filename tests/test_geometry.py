import itertools

from pyspark.sql import functions as F

from mobiscope.functions.geometry import point_in_ring, point_in_ring_array, make_ring
from mobiscope.operators.spatial import locate_points


def _inside(spark, ring, points):
    df = spark.createDataFrame(points, "x double, y double")
    cols = [(F.lit(float(a)), F.lit(float(b))) for a, b in ring]
    unrolled = point_in_ring(F.col("x"), F.col("y"), cols)
    arr = point_in_ring_array(F.struct(F.col("x").alias("lon"), F.col("y").alias("lat")), make_ring(cols))
    out = df.select("x", "y", unrolled.alias("u"), arr.alias("a")).collect()
    for r in out:
        assert r.u == r.a
    return {(r.x, r.y): r.u for r in out}


def test_rectangle_owns_east_and_north_edges(spark):
    square = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 2)]
    got = _inside(spark, square, [(2.0, 2.0), (4.0, 2.0), (2.0, 4.0), (0.0, 2.0), (2.0, 0.0), (5.0, 2.0), (4.0, 4.0)])
    assert got[(2.0, 2.0)] and got[(4.0, 2.0)] and got[(2.0, 4.0)] and got[(4.0, 4.0)]
    assert not got[(0.0, 2.0)] and not got[(2.0, 0.0)] and not got[(5.0, 2.0)]


def test_pentagon_points_by_true_edges(spark):
    ring = [(0, 0), (4, 0), (4, 4), (2, 6), (0, 4)]
    pts = [(1.0, 6.0), (1.0, 4.5), (3.0, 5.5), (3.0, 4.5), (2.0, 6.5)]
    expected = {(1.0, 6.0): False, (1.0, 4.5): True, (3.0, 5.5): False, (3.0, 4.5): True, (2.0, 6.5): False}
    # Same answer from every starting vertex and in both directions.
    for start in range(5):
        rotated = ring[start:] + ring[:start]
        for r in (rotated, rotated[::-1]):
            assert _inside(spark, r, pts) == expected


def test_concave_ring(spark):
    ring = [(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)]  # a notch from the top
    got = _inside(spark, ring, [(2.0, 3.0), (1.0, 1.0), (3.0, 1.0), (2.0, 0.5)])
    assert got == {(2.0, 3.0): False, (1.0, 1.0): True, (3.0, 1.0): True, (2.0, 0.5): True}


def test_null_or_nan_matches_nothing(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 1.0), (float("nan"), 1.0)], "x double, y double")
    ring = [(F.lit(0.0), F.lit(0.0)), (F.lit(4.0), F.lit(0.0)), (F.lit(4.0), F.lit(4.0)), (F.lit(None).cast("double"), F.lit(4.0)), (F.lit(0.0), F.lit(2.0))]
    assert [r.i for r in df.select(point_in_ring(F.col("x"), F.col("y"), ring).alias("i")).collect()] == [False] * 3


def test_spatial_join_matches_brute_force(spark):
    # Overlapping squares and a triangle on a 1/8 grid; every grid point checked.
    cities = [
        ("A", [(0, 0), (2, 0), (2, 2), (0, 2), (0, 1)]),
        ("B", [(1, 1), (3, 1), (3, 3), (1, 3), (1, 2)]),
        ("C", [(0.5, 2.5), (2.5, 4.0), (0.5, 4.0), (0.5, 3.5), (0.5, 3.0)]),
    ]
    rows = []
    for name, ring in cities:
        row = [name]
        for lon, lat in ring:
            row += [float(lat), float(lon)]
        rows.append(tuple(row))
    cols = "cityname string, " + ", ".join(f"lat{i} double, lon{i} double" for i in range(1, 6))
    polys = spark.createDataFrame(rows, cols)
    grid = [(i / 8, j / 8) for i, j in itertools.product(range(-4, 30), range(-4, 36))]
    pts = spark.createDataFrame([(f"P{k}", x, y) for k, (x, y) in enumerate(grid)], "pid string, x double, y double")
    got = {(r.pid, r.cityname) for r in locate_points(pts, polys, cell_degrees=0.5).select("pid", "cityname").collect()}
    checks = spark.createDataFrame([(f"P{k}", x, y, n) for k, (x, y) in enumerate(grid) for n, _ in cities], "pid string, x double, y double, cityname string")
    exp = set()
    for name, ring in cities:
        sub = checks.where(F.col("cityname") == name)
        ring_cols = [(F.lit(float(a)), F.lit(float(b))) for a, b in ring]
        exp |= {(r.pid, name) for r in sub.where(point_in_ring(F.col("x"), F.col("y"), ring_cols)).collect()}
    assert got == exp and len(got) > 100
