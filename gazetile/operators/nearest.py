"""Nearest-neighbour search: find the closest shape within a maximum distance of each point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetile.operators.edges import explode_edges, explode_paths
from gazetile.operators.grid import box_covers_point, box_index
from gazetile.operators.skew import repartition_by_keys, repartition_if_small

# Distances within this tolerance of each other are treated as equal.
TIE_TOLERANCE = 1e-12

_MIN_CHUNK_EDGES = 8


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _chunk_paths(shapes: DataFrame, margin: float) -> DataFrame:
    """Split each path of n edges into chunks of about sqrt(n) edges, each with a bounding box expanded by `margin`."""
    n_vertices = F.size("vertices")
    return (
        explode_paths(repartition_if_small(shapes.select("id", "geom")))
        .withColumn(
            "n_edges",
            F.greatest(F.sqrt(n_vertices).cast("int"), F.lit(_MIN_CHUNK_EDGES)),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(1), F.greatest(n_vertices - 1, F.lit(1)), "n_edges")
            ),
        )
        .select(
            "id",
            "role",
            F.slice("vertices", F.col("start"), F.col("n_edges") + 1).alias("vertices"),
        )
        .withColumns(
            {f"{axis}min": F.array_min(f"vertices.{axis}") - margin for axis in "xy"}
        )
        .withColumns(
            {f"{axis}max": F.array_max(f"vertices.{axis}") + margin for axis in "xy"}
        )
    )


def nearest_shapes(points: DataFrame, shapes: DataFrame, reach: float) -> DataFrame:
    """Return (point_id, id, distance) for each point's nearest shape with a boundary, line or point within `reach`.

    Ties are broken by lowest id. The first pass computes an upper bound on the distance from one vertex per chunk. The
    second computes edge distances only for chunks whose bounding box is within that bound. The result is exact.
    """
    margin = reach + 4 * TIE_TOLERANCE
    zero = F.lit(0.0)
    lon, lat, ax, ay, bx, by, fraction = map(
        F.col, ("lon", "lat", "ax", "ay", "bx", "by", "along")
    )
    index = box_index(_chunk_paths(shapes, margin))
    in_box = box_covers_point(lon, lat)
    vertex_distance = _length(
        lon - F.col("vertices")[0].x, lat - F.col("vertices")[0].y
    )
    box_distance = _length(
        F.greatest(F.greatest(F.col("xmin") - lon, lon - F.col("xmax")) + margin, zero),
        F.greatest(F.greatest(F.col("ymin") - lat, lat - F.col("ymax")) + margin, zero),
    )
    # Project the point onto the edge, as a fraction of its length (0 at the start, 1 at the end).
    dx, dy = bx - ax, by - ay
    projection = F.try_divide((lon - ax) * dx + (lat - ay) * dy, dx * dx + dy * dy)

    bounded = (
        index.probe(
            repartition_by_keys(points.select("point_id", "lon", "lat"), "point_id"),
            "lon",
            "lat",
            in_box,
        )
        .groupBy("point_id", "lon", "lat")
        .agg(
            (F.least(F.min(vertex_distance), F.lit(reach)) + 4 * TIE_TOLERANCE).alias(
                "bound"
            )
        )
    )
    candidates = index.probe(
        bounded, "lon", "lat", in_box & (box_distance <= F.col("bound"))
    )
    return (
        explode_edges(candidates.select("point_id", "lon", "lat", "id", "vertices"))
        .withColumn("along", F.least(F.greatest(projection, zero), F.lit(1.0)))
        .groupBy("point_id", "id")
        .agg(
            F.min(_length(lon - ax - fraction * dx, lat - ay - fraction * dy)).alias(
                "distance"
            )
        )
        .withColumn("least", F.min("distance").over(Window.partitionBy("point_id")))
        .where(
            (F.col("least") <= reach)
            & (F.col("distance") <= F.col("least") + TIE_TOLERANCE)
        )
        .groupBy("point_id")
        .agg(F.min("id").alias("id"), F.min("distance").alias("distance"))
    )
