"""Point-in-polygon join of cell sites with city boundaries.

Each polygon's bounding box is covered by square grid cells, from the finest of
a few grids in which the box is at most ``BOX_CELLS`` cells wide and high.  A
point falls in one cell of each grid.  Points and polygons are equi-joined on
grid and cell, then the exact even-odd test decides.  A point therefore meets
only polygons whose boxes are near it, a polygon of any extent has a bounded
number of cells, and no pair appears twice.  Spark picks the join from the
sides' sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiscope.functions.geometry import point_in_ring

DEFAULT_CELL_DEGREES = 0.125
CITY_VERTICES = 5
BOX_CELLS = 16
#: Grids in use, each ``BOX_CELLS`` times coarser than the one before.
GRIDS = 4


def city_ring(prefix: str = "") -> list[tuple[Column, Column]]:
    """Vertex columns (lonN, latN) of a cities-table row."""
    return [(F.col(f"{prefix}lon{i}"), F.col(f"{prefix}lat{i}")) for i in range(1, CITY_VERTICES + 1)]


def _cell(c: Column, size: float, grid: int) -> Column:
    """The cell of ``c`` in a grid; in the coarsest, all that lies far out shares the outermost cells."""
    cell = c / F.lit(size * BOX_CELLS**grid)
    if grid == GRIDS - 1:
        cell = F.greatest(F.lit(-BOX_CELLS / 2), F.least(F.lit(BOX_CELLS / 2), cell))
    return F.floor(cell).cast("long")


def polygon_cells(polygons: DataFrame, cell_degrees: float) -> DataFrame:
    """One row per (polygon, cell of its grid touching its bounding box)."""
    ring = city_ring()
    lons, lats = [lon for lon, _ in ring], [lat for _, lat in ring]
    defined = reduce(lambda a, c: a & c.isNotNull() & ~F.isnan(c), [*lons, *lats], F.lit(True))
    extent = F.greatest(F.greatest(*lons) - F.least(*lons), F.greatest(*lats) - F.least(*lats))
    grid = sum((extent > cell_degrees * (BOX_CELLS - 1) * BOX_CELLS**g).cast("int") for g in range(GRIDS - 1))
    boxed = polygons.where(defined).withColumn("_grid", grid)
    by_grid = lambda c: F.coalesce(*[F.when(F.col("_grid") == g, _cell(c, cell_degrees, g)) for g in range(GRIDS)])
    across = F.sequence(by_grid(F.least(*lons)), by_grid(F.greatest(*lons)))
    up = F.sequence(by_grid(F.least(*lats)), by_grid(F.greatest(*lats)))
    return boxed.withColumn("_cx", F.explode(across)).withColumn("_cy", F.explode(up))


def locate_points(
    points: DataFrame, polygons: DataFrame, x: str = "x", y: str = "y", *, cell_degrees: float = DEFAULT_CELL_DEGREES
) -> DataFrame:
    """Inner spatial join: one row per (point row, polygon containing it).

    ``polygons`` carries the city columns (lon1..lat5 and any payload).  A
    point in no polygon is absent; a point in two polygons appears twice.
    """
    px, py = F.col(x), F.col(y)
    cells = [F.struct(F.lit(g).alias("_grid"), _cell(px, cell_degrees, g).alias("_cx"), _cell(py, cell_degrees, g).alias("_cy")) for g in range(GRIDS)]
    known = points.where(px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py))
    placed = known.select("*", F.inline(F.array(*cells)))
    joined = placed.join(polygon_cells(polygons, cell_degrees), ["_grid", "_cx", "_cy"], "inner")
    return joined.where(point_in_ring(px, py, city_ring())).drop("_grid", "_cx", "_cy")
