"""Measurements, basic constructors and the orientation predicate for the geometry struct."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile import schemas

BOX_COLUMNS = tuple(schemas.BBOX_FIELDS)

# A floating-point cross product's sign is reliable above this bound, relative to its two terms (Shewchuk, 1997).
ORIENTATION_ERROR_BOUND = 4e-16


def multipolygon(polygons: str = "geom.polygons") -> Column:
    """Build a MultiPolygon from `polygons`. By default, this is `geom` without its lines and points."""
    return F.struct(F.lit("MultiPolygon"), polygons, F.array(), F.array()).cast(
        schemas.GEOM
    )


def has_surface(geom: str = "geom") -> Column:
    return F.size(f"{geom}.polygons") > 0


def surfaces(shapes: DataFrame) -> DataFrame:
    """Filter to rows that have polygons, and drop the lines and points from `geom`."""
    return shapes.where(has_surface()).withColumn("geom", multipolygon())


def shape_columns(shapes: DataFrame) -> list[str]:
    """Return the columns that represent the geometry: `geom`, or all entry columns of a stored index."""
    if "geom" in shapes.columns:
        return ["geom"]
    entry_columns = {
        "shape_key",
        "cell",
        *schemas.SHAPE_BBOX_FIELDS,
        *schemas.CELL_ENTRY.names,
        *schemas.OUTLINE_ENTRY.names,
    }
    return [name for name in shapes.columns if name in entry_columns]


def vertices_of(geom: str = "geom") -> Column:
    """Return all vertices, including ring-closing and duplicate ones."""
    return F.concat(
        F.flatten(F.flatten(f"{geom}.polygons")),
        F.flatten(f"{geom}.lines"),
        f"{geom}.points",
    )


def vertex_count(geom: str = "geom") -> Column:
    return F.size(vertices_of(geom))


def _bbox_bounds(geom: str) -> dict[str, Column]:
    vertices = vertices_of(geom)
    xs, ys = vertices.x, vertices.y
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def bounding_box(geom: str = "geom") -> Column:
    """Return the bounding box of all vertices as a struct (xmin, ymin, xmax, ymax)."""
    return F.struct(*(bound.alias(name) for name, bound in _bbox_bounds(geom).items()))


def with_bounding_box(df: DataFrame) -> DataFrame:
    """Add or refresh the top-level bounding box columns of `geom`, which enable Parquet row group skipping."""
    # If the bounds were nullable, Spark would recompute them all just to filter out nulls before a join.
    return df.withColumns(
        {
            name: F.coalesce(bound, F.lit(math.nan))
            for name, bound in _bbox_bounds("geom").items()
        }
    )


@cache
def area(geom: str = "geom") -> Column:
    """Return the area of a valid geometry in square degrees, excluding holes."""

    def ring_area(ring: Column, ring_index: Column) -> Column:
        # Measure y relative to the ring's first vertex to preserve precision for small rings far from the equator.
        def add_edge(acc: Column, i: Column) -> Column:
            a, b, base_y = ring[i - 1], ring[i], ring[0].y
            return acc + (a.x - b.x) * ((a.y - base_y) + (b.y - base_y))

        twice_area = F.aggregate(
            F.sequence(F.lit(1), F.size(ring) - 1), F.lit(0.0), add_edge
        )
        return F.when(ring_index == 0, 0.5).otherwise(-0.5) * F.abs(twice_area)

    ring_areas = F.flatten(
        F.transform(f"{geom}.polygons", lambda rings: F.transform(rings, ring_area))
    )
    return F.aggregate(ring_areas, F.lit(0.0), lambda acc, x: acc + x)


def perimeter(geom: str = "geom") -> Column:
    """Return the total length of all rings in degrees."""

    def add_ring(total: Column, ring: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.size(ring) - 1),
            total,
            lambda acc, i: acc
            + F.hypot(ring[i].x - ring[i - 1].x, ring[i].y - ring[i - 1].y),
        )

    return F.aggregate(F.flatten(f"{geom}.polygons"), F.lit(0.0), add_ring)


def _widest_gap_midpoint(values: Column, step: int) -> Column:
    """Return the midpoint of the widest gap between the sorted values. A `step` of 2 considers every other gap."""

    def find_midpoint(sorted_values: Column) -> Column:
        def gap(end: Column) -> Column:
            low = sorted_values[end - 1]
            high = sorted_values[end]
            return F.struct(
                (high - low).alias("width"), ((low + high) / 2).alias("middle")
            )

        return F.array_max(
            F.transform(
                F.sequence(F.lit(1), F.size(sorted_values) - 1, F.lit(step)), gap
            )
        ).middle

    # Transforming a single-element array makes Spark evaluate the element once, however often it is referenced.
    return F.transform(F.array(F.array_sort(values)), find_midpoint)[0]


def interior_point(geom: str = "geom") -> Column:
    """Return a point (x, y) strictly inside a valid surface: the widest span's midpoint on a vertex-free scanline."""

    def with_height(rings: Column) -> Column:
        return F.struct(
            (F.array_max(rings[0].y) - F.array_min(rings[0].y)).alias("height"),
            rings.alias("rings"),
        )

    def find_crossings(ring: Column, y: Column) -> Column:
        def interpolate_x(i: Column) -> Column:
            a, b = ring[i - 1], ring[i]
            return b.x + (y - b.y) / (a.y - b.y) * (a.x - b.x)

        edge_indices = F.sequence(F.lit(1), F.size(ring) - 1)
        return F.transform(
            F.filter(edge_indices, lambda i: (ring[i - 1].y > y) != (ring[i].y > y)),
            interpolate_x,
        )

    def find_interior_point(rings: Column) -> Column:
        def point_on_scanline(y: Column) -> Column:
            xs = F.flatten(F.transform(rings, lambda ring: find_crossings(ring, y)))
            return F.struct(_widest_gap_midpoint(xs, step=2).alias("x"), y.alias("y"))

        return F.transform(
            F.array(_widest_gap_midpoint(F.flatten(rings).y, step=1)), point_on_scanline
        )[0]

    tallest_polygon = F.array_max(F.transform(f"{geom}.polygons", with_height)).rings
    return F.transform(F.array(tallest_polygon), find_interior_point)[0]


def side_of_line(
    ax: Column, ay: Column, bx: Column, by: Column, x: Column, y: Column
) -> Column:
    """Return 1 if (x, y) is left of the line from (ax, ay) to (bx, by), -1 if right of it and 0 if collinear.

    Double precision is sufficient except in nearly collinear cases. For those, each axis is scaled to 61-bit integers
    and the products are computed as 38-digit decimals. This is exact unless one of an axis' three values is over 256
    times smaller than another, in which case only that value's bits below 2 ** -60 of the largest are lost.
    """

    def exact_differences(origin: Column, *others: Column) -> list[Column]:
        scale = F.pow(
            2.0, 60 - F.floor(F.log2(F.greatest(F.abs(origin), *map(F.abs, others))))
        )
        scaled_origin = (origin * scale).cast("long")
        return [
            ((value * scale).cast("long") - scaled_origin).cast("decimal(19, 0)")
            for value in others
        ]

    left = (bx - ax) * (y - ay)
    right = (by - ay) * (x - ax)
    (line_dx, point_dx), (line_dy, point_dy) = exact_differences(
        ax, bx, x
    ), exact_differences(ay, by, y)
    approx = left - right
    exact = (line_dx * point_dy - line_dy * point_dx).cast("double")
    return F.signum(
        F.when(
            F.abs(approx) >= ORIENTATION_ERROR_BOUND * (F.abs(left) + F.abs(right)),
            approx,
        ).otherwise(exact)
    )


@cache
def z_order(bits: int = 24) -> Column:
    """Return the global Z-order (Morton) code of the bounding box columns' centre, with `bits` bits per axis."""

    def spread_bits(min_col: str, max_col: str) -> Column:
        """Quantize the centre on one axis and interleave its bits with zeros by parsing the binary digits as base 4."""
        centre = F.least(
            F.greatest(F.col(min_col) / 2 + F.col(max_col) / 2, F.lit(-180)), F.lit(180)
        )
        return F.conv(F.bin(F.floor((centre + 180) / 361 * 2**bits)), 4, 10).cast(
            "long"
        )

    return spread_bits("xmin", "xmax") + 2 * spread_bits("ymin", "ymax")
