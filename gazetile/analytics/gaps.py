"""Detect gaps in gazetteer coverage from unmatched points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.functions.coordinates import (
    has_finite_coordinates,
    is_within_world_bounds,
)
from gazetile.operators.copies import deduplicate_shapes
from gazetile.operators.graphs import connected_components
from gazetile.operators.lookup import (
    with_lowest_id_per_layer,
    summarize_matches,
    surface_index,
)
from gazetile.operators.nearest import nearest_shapes
from gazetile.operators.skew import skew_aware_join
from gazetile.session import materialize

# A cell (x, y) is encoded as x * _COLUMN_STRIDE + y, which sorts by x and then by y.
_COLUMN_BITS = 32
_COLUMN_STRIDE = 2**_COLUMN_BITS
_NEIGHBOUR_OFFSETS = (1, _COLUMN_STRIDE - 1, _COLUMN_STRIDE, _COLUMN_STRIDE + 1)


def find_coverage_gaps(points: DataFrame, places: DataFrame) -> DataFrame:
    """Return one-degree cells containing points outside every country, with n_points, n_no_country and n_no_place."""
    shapes = places.select(
        "id", F.col("layer").eqNullSafe("country").alias("is_country"), "geom"
    )
    index = surface_index(
        deduplicate_shapes(shapes, "is_country"), ("id", "is_country")
    )
    valid_points = points.where(is_within_world_bounds()).select(
        "point_id", "lon", "lat"
    )
    return (
        summarize_matches(valid_points, index, in_country=F.bool_or("is_country"))
        .groupBy(
            F.floor("lon").cast("int").alias("cell_x"),
            F.floor("lat").cast("int").alias("cell_y"),
        )
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(~F.col("in_country").eqNullSafe(True)).alias("n_no_country"),
            F.count_if(F.isnull("in_country")).alias("n_no_place"),
        )
        .where(F.col("n_no_country") > 0)
    )


def find_nearest_locality(
    points: DataFrame, places: DataFrame, max_distance: float
) -> DataFrame:
    """Return the nearest locality and its distance for each point outside every locality.

    Both are null if no locality is within `max_distance` degrees.
    """
    valid_points = points.where(has_finite_coordinates()).select(
        "point_id", "lon", "lat"
    )
    unmatched = materialize(
        with_lowest_id_per_layer(valid_points, places, ["locality"])
        .where(F.isnull("locality_id"))
        .drop("locality_id")
    )
    localities = deduplicate_shapes(
        places.where(F.col("layer") == "locality").select("id", "geom")
    )
    nearest = nearest_shapes(unmatched, localities, max_distance).withColumnRenamed(
        "id", "locality_id"
    )
    return unmatched.select("point_id").join(nearest, "point_id", "left")


def _cluster_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Group cells that share a side or corner into connected components. Returns (cell, cluster)."""
    offsets = cells.select(
        F.col("cell").alias("a"),
        F.explode(F.lit(list(_NEIGHBOUR_OFFSETS))).alias("step"),
    )
    edges = offsets.select("a", (F.col("a") + F.col("step")).alias("b")).join(
        cells.toDF("b"), "b", "semi"
    )
    components = connected_components(edges).toDF("cell", "cluster")
    return cells.join(components, "cell", "left").withColumn(
        "cluster", F.coalesce("cluster", "cell")
    )


def find_unmapped_settlements(
    points: DataFrame,
    places: DataFrame,
    cells_per_degree: int = 64,
    min_points: int = 5,
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least `min_points` points in a country but outside every locality.

    Each cluster is identified by its minimum cell and has n_cells, n_points, n_devices and a mean position.
    """
    x, y = (F.floor(F.col(axis) * cells_per_degree) for axis in ("lon", "lat"))
    by_device = materialize(
        with_lowest_id_per_layer(
            points.where(has_finite_coordinates()), places, ["country", "locality"]
        )
        .where(F.isnotnull("country_id") & F.isnull("locality_id"))
        .groupBy((x * _COLUMN_STRIDE + y).alias("cell"), "device_id")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("lon").alias("lon"),
            F.sum("lat").alias("lat"),
        )
    )
    by_cell = by_device.groupBy("cell").agg(F.sum("n_points").alias("n_points"))
    dense_cells = materialize(
        by_cell.where(F.col("n_points") >= min_points).select("cell")
    )
    min_cell_y = (
        F.pmod(F.min("cell") + _COLUMN_STRIDE // 2, F.lit(_COLUMN_STRIDE))
        - _COLUMN_STRIDE // 2
    )
    return (
        skew_aware_join(by_device, _cluster_adjacent_cells(dense_cells), "cell")
        .groupBy("cluster")
        .agg(
            F.shiftright(F.min("cell") - min_cell_y, _COLUMN_BITS).alias("cell_x"),
            min_cell_y.alias("cell_y"),
            F.count_distinct("cell").alias("n_cells"),
            F.sum("n_points").alias("n_points"),
            F.count_distinct("device_id").alias("n_devices"),
            *((F.sum(axis) / F.sum("n_points")).alias(axis) for axis in ("lon", "lat")),
        )
        .drop("cluster")
    )
