"""Explode geometries into path and edge rows, and run ray-casting tests against them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.functions.geometry import side_of_line
from gazetile.kernels.entries import BORDER, FIRST, LAST, LINE

# Bit flags for the `hit` column.
_CROSSED = 1
_ON_BORDER = 2
_ON_LINE_OR_POINT = 4

# Point location predicates. Each names a boolean column returned by `aggregate_ray_hits`.
COVERED = "covered"
STRICTLY_INSIDE = "inside"
IN_INTERIOR = "in_interior"
ON_BORDER = "on_border"
LOCATION_COLUMNS = (COVERED, STRICTLY_INSIDE, IN_INTERIOR, ON_BORDER)


def explode_paths(shapes: DataFrame) -> DataFrame:
    """Explode `geom` into one row per ring, line and point, replacing it with `role` and `vertices` columns."""
    paths_by_role = {
        BORDER: F.flatten("geom.polygons"),
        LINE: F.col("geom.lines"),
        0: F.transform("geom.points", lambda point: F.array(point)),
    }
    path_groups = F.array(
        *(
            F.struct(F.lit(role).alias("role"), paths.alias("paths"))
            for role, paths in paths_by_role.items()
        )
    )
    return (
        shapes.select("*", F.inline(path_groups))
        .withColumn("vertices", F.explode("paths"))
        .drop("geom", "paths")
    )


def explode_edges(paths: DataFrame) -> DataFrame:
    """Replace `vertices` with one row per edge (ax, ay, bx, by). A single vertex becomes a zero-length edge."""
    n_edges = F.greatest(F.size("vertices") - 1, F.lit(1))
    edges = F.arrays_zip(
        F.slice("vertices", 1, n_edges).alias("_a"),
        F.slice("vertices", -n_edges, n_edges).alias("_b"),
    )
    coordinates = {
        f"{endpoint}{axis}": F.col(f"_{endpoint}.{axis}")
        for endpoint in "ab"
        for axis in "xy"
    }
    return (
        paths.select("*", F.inline(edges))
        .withColumns(coordinates)
        .drop("vertices", "_a", "_b")
    )


@cache
def _side_of_edge() -> Column:
    return side_of_line(*map(F.col, ("ax", "ay", "bx", "by", "lon", "lat")))


def cast_rays(pairs: DataFrame) -> DataFrame:
    """Test an eastward ray from each row's point (lon, lat) against its edge (ax, ay, bx, by, role).

    Rows are dropped if the ray misses the edge's bounding box. The edge columns are replaced with `hit`, which flags
    whether the ray crosses the edge or starts on it.
    """
    lon, lat, ax, ay, bx, by, role, side = map(
        F.col, ("lon", "lat", "ax", "ay", "bx", "by", "role", "side")
    )
    is_border = role.bitwiseAND(BORDER) > 0
    is_crossing = is_border & ((ay > lat) != (by > lat)) & (side == F.signum(by - ay))
    at_line_start = (
        (role.bitwiseAND(LINE | FIRST) == LINE | FIRST) & (lon == ax) & (lat == ay)
    )
    at_line_end = (
        (role.bitwiseAND(LINE | LAST) == LINE | LAST) & (lon == bx) & (lat == by)
    )
    hit = (
        F.when(
            (side != 0) | (lon < F.least(ax, bx)),
            F.when(is_crossing, _CROSSED).otherwise(0),
        )
        .when(is_border, _ON_BORDER)
        .when(at_line_start | at_line_end, 0)
        .otherwise(_ON_LINE_OR_POINT)
    )
    return (
        pairs.where(
            lat.between(F.least(ay, by), F.greatest(ay, by))
            & (lon <= F.greatest(ax, bx))
        )
        .withColumn("side", _side_of_edge())
        .withColumn("hit", hit)
        .drop("ax", "ay", "bx", "by", "role", "side")
    )


def aggregate_ray_hits(
    hits: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `cast_rays` output into location flags, grouping by `keys`, which identify a point-shape pair.

    `inside` means strictly inside the polygon by the even-odd rule, `on_border` means on its boundary, and `covered`
    means either. `in_interior` means inside the polygon, on a point geometry, or on a line excluding its endpoints.
    """
    on_border = F.bit_or("hit").bitwiseAND(_ON_BORDER) > 0
    inside = (F.bit_xor("hit").bitwiseAND(_CROSSED) > 0) & ~on_border
    return hits.groupBy(*keys).agg(
        *(F.first(name).alias(name) for name in carried),
        (inside | on_border).alias(COVERED),
        inside.alias(STRICTLY_INSIDE),
        (inside | (F.bit_or("hit").bitwiseAND(_ON_LINE_OR_POINT) > 0)).alias(
            IN_INTERIOR
        ),
        on_border.alias(ON_BORDER),
    )


def locate_in_own_shape(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Test each row's distinct `positions` (x, y) against its `geom`, returning lon, lat, `keys` and location flags.

    Positions that are trivially outside the geometry are omitted.
    """
    # A line's interior excludes its endpoints, even if the line also passes through one of them.
    non_endpoints = F.array_except(
        "positions", F.array(F.element_at("vertices", 1), F.element_at("vertices", -1))
    )
    positions = F.when(F.col("role") == LINE, non_endpoints).otherwise(
        F.col("positions")
    )
    edges = explode_edges(explode_paths(shapes).withColumn("positions", positions))
    return aggregate_ray_hits(
        cast_rays(edges.select("*", F.inline("positions").alias("lon", "lat"))),
        ["lon", "lat", *keys],
    )
