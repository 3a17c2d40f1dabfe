"""How far the ground of each city lies from the nearest cell site.

The nearest site is searched in space, on a unit sphere cut into cubes: a site
outside the cubes around a point's own is at least one cube's width away.
Points without a site that near go on to cubes four times as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiscope.functions.geometry import point_in_ring
from mobiscope.operators.spatial import city_ring
from mobiscope.sources.warehouse import Warehouse

EARTH_RADIUS_KM = 6371.0
SQUARES_PER_DEGREE = 128
#: Degrees that a point keeps from the edges of its shape.
EDGE = 1e-9
#: Width of the first cubes, in radii: about a kilometre and a half.
FIRST_CUBE = 4.0**-6
_SPACE = ["px", "py", "pz"]


def _from_edge(x: Column, y: Column, a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Squared distance of (x, y) from the edge between ``a`` and ``b``."""
    (ax, ay), dx, dy = a, b[0] - a[0], b[1] - a[1]
    size = dx * dx + dy * dy
    along = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((x - ax) * dx + (y - ay) * dy) / size))).otherwise(0.0)
    return (x - ax - along * dx) ** 2 + (y - ay - along * dy) ** 2


def city_points(cities: DataFrame, squares: int = SQUARES_PER_DEGREE) -> DataFrame:
    """(cityname, x, y) of the centres of all squares inside a city's shapes, each once."""
    ring = city_ring()
    lons, lats = [lon for lon, _ in ring], [lat for _, lat in ring]
    readable = cities.where(" and ".join(f"lon{i} is not null and lat{i} is not null" for i in range(1, 6)))
    over = lambda c: F.explode(F.sequence(F.floor(F.least(*c) * squares), F.floor(F.greatest(*c) * squares)))
    # The columns of squares are dealt out before they are filled, so a large city is no single task's work.
    columns = readable.withColumn("column", over(lons)).repartition("cityid", "column")
    centre = lambda c: (F.col(c) + 0.5) / squares
    points = columns.withColumn("row", over(lats)).withColumns({"x": centre("column"), "y": centre("row")})
    x, y = F.col("x"), F.col("y")
    clear = F.least(*[_from_edge(x, y, ring[i], ring[(i + 1) % len(ring)]) for i in range(len(ring))]) >= EDGE**2
    return points.where(point_in_ring(x, y, ring) & clear).select("cityname", "x", "y").distinct()


def _in_space(rows: DataFrame) -> DataFrame:
    lon, lat = F.radians("x"), F.radians("y")
    return rows.withColumns({"px": F.cos(lat) * F.cos(lon), "py": F.cos(lat) * F.sin(lon), "pz": F.sin(lat)})


def with_nearest_site(wh: Warehouse, points: DataFrame, sites: DataFrame) -> DataFrame:
    """``points`` with ``km``, the great-circle distance to the nearest of ``sites`` (both x, y in degrees)."""
    sites = wh.write(_in_space(sites.select("x", "y").distinct()).select(*[F.col(c).alias(f"s{c}") for c in _SPACE]), "coverage/sites")
    open_points = wh.write(_in_space(points), "coverage/points")
    found, width, step = [], FIRST_CUBE, 0
    cube = lambda prefix, width: F.struct(*[F.floor(F.col(prefix + c) / width).alias(c) for c in _SPACE])
    around = F.array(*[F.struct(*[(F.col(f"cube.{c}") + d).alias(c) for c, d in zip(_SPACE, (i, j, k))]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    while not sites.isEmpty() and not open_points.isEmpty():
        placed = open_points.withColumn("cube", cube("", width))
        near = placed.select("cube").distinct().withColumn("at", F.explode(around)).join(sites.withColumn("at", cube("s", width)), "at").drop("at")
        apart = sum((F.col(c) - F.col(f"s{c}")) ** 2 for c in _SPACE)
        best = placed.join(near, "cube", "left").groupBy(*points.columns, *_SPACE).agg(F.sqrt(F.min(apart)).alias("chord"))
        best = wh.write(best, f"coverage/nearest/{step}")
        # Cubes as wide as the sphere leave no site out.
        sure = F.coalesce(F.col("chord") <= width, F.lit(False)) | F.lit(width >= 2)
        found.append(best.where(sure))
        open_points, width, step = best.where(~sure).drop("chord"), width * 4, step + 1
    if not found:
        return points.limit(0).withColumn("km", F.lit(0.0))
    return reduce(DataFrame.unionByName, found).select(*points.columns, (2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.col("chord") / 2))).alias("km"))


def coverage_gaps(wh: Warehouse, cities: DataFrame, sites: DataFrame, squares: int = SQUARES_PER_DEGREE) -> DataFrame:
    """Per city: its points, their mean and greatest distance to a site, and the farthest point."""
    far = with_nearest_site(wh, city_points(cities, squares), sites)
    worst = F.max(F.struct("km", "x", "y"))
    gaps = far.groupBy("cityname").agg(F.count("*").alias("points"), F.avg("km").alias("mean_km"), worst.alias("worst"))
    return gaps.select("cityname", "points", "mean_km", F.col("worst.km").alias("farthest_km"), F.col("worst.x").alias("gap_x"), F.col("worst.y").alias("gap_y"))
