"""Planar point-in-polygon tests as native column expressions.

A ring is a list of (lon, lat) vertices, closed implicitly.  A point (x, y)
is inside when an odd number of edges (a, b) have ``(a.lon < x) != (b.lon < x)``
and cross longitude x strictly below latitude y (the even-odd rule).  So a
rectangle holds its east and north edges but not its west and south ones.

The crossing test is done by cross-multiplication instead of division: for
coordinates on a binary grid (multiples of 1/512 degree) every product is exact,
so points lying exactly on a slanted edge are decided without rounding.  A null
or NaN coordinate in the point or the ring matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _edge_crosses(ax: Column, ay: Column, bx: Column, by: Column, x: Column, y: Column) -> Column:
    """1 when edge (a, b) straddles longitude x and crosses it strictly below y, else 0."""
    straddles = (ax < x) != (bx < x)
    dx = bx - ax
    lhs = (x - ax) * (by - ay)
    rhs = (y - ay) * dx
    below = F.when(dx > 0, lhs < rhs).otherwise(lhs > rhs)
    return F.when(straddles & below, F.lit(1)).otherwise(F.lit(0))


def point_in_ring(x: Column, y: Column, ring: Sequence[tuple[Column, Column]]) -> Column:
    """Even-odd containment of (x, y) in a ring given as vertex columns.

    The ring has a fixed number of vertices known when the plan is built (city
    boundaries have five), so the test unrolls into plain arithmetic that stays
    inside whole-stage code generation.
    """
    n = len(ring)
    crossings = None
    for i in range(n):
        ax, ay = ring[i]
        bx, by = ring[(i + 1) % n]
        term = _edge_crosses(ax, ay, bx, by, x, y)
        crossings = term if crossings is None else crossings + term
    defined = _finite(x) & _finite(y)
    for lon, lat in ring:
        defined = defined & _finite(lon) & _finite(lat)
    return F.coalesce(defined & (crossings % 2 == 1), F.lit(False))


def make_point(lon: Column, lat: Column) -> Column:
    """A point struct with named fields."""
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def make_ring(vertices: Sequence[tuple[Column, Column]]) -> Column:
    """A ring as ``array<struct<lon, lat>>``."""
    return F.array(*[make_point(lon, lat) for lon, lat in vertices])


def point_in_ring_array(point: Column, ring: Column) -> Column:
    """Even-odd containment for a ring column of any length.

    Pairs each vertex with its successor through higher-order array functions,
    so rings of different lengths share one expression.
    """
    x = point.getField("lon")
    y = point.getField("lat")
    n = F.size(ring)
    succ = F.transform(ring, lambda v, i: F.element_at(ring, ((i + 1) % n) + 1))
    edges = F.arrays_zip(ring.alias("a"), succ.alias("b"))
    crossings = F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: acc
        + _edge_crosses(
            e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"], x, y
        ),
    )
    defined = (
        _finite(x)
        & _finite(y)
        & (n >= 3)
        & F.forall(ring, lambda v: _finite(v["lon"]) & _finite(v["lat"]))
    )
    return F.coalesce(defined & (crossings % 2 == 1), F.lit(False))
