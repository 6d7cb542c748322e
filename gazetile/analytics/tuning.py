"""Metrics for tuning a build's vertex limit and simplification tolerance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.functions.geojson import to_geojson
from gazetile.functions.geometry import BOX_COLUMNS, area, has_surface, vertex_count
from gazetile.operators.copies import DuplicateGroups
from gazetile.operators.grid import box_index, box_join
from gazetile.operators.shapes import ShapeIndex
from gazetile.operators.simplify import simplify
from gazetile.operators.tiling import Tiling, create_root_tiles, tessellate
from gazetile.session import materialize


def compare_tile_limits(
    places: DataFrame, points: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return the tiles table's size and the number of candidate tiles a point lookup would test, per vertex limit."""
    limit_col = F.explode(F.lit(list(limits))).alias("max_points")
    tiles = tessellate(
        create_root_tiles(places).select("*", limit_col),
        F.col("max_points"),
        Tiling.last_level,
    )
    tiles = materialize(tiles.withColumn("area", area()).drop("geom"))
    tile_stats = tiles.groupBy("max_points").agg(
        F.count("*").alias("n_tiles"),
        F.count_distinct(F.when(F.col("level") > 0, F.col("place_id"))).alias(
            "n_split_places"
        ),
        F.max("level").alias("max_level"),
        F.sum("complexity").alias("n_vertices"),
        F.sum("area").alias("total_area"),
    )
    point_counts = points.groupBy("lon", "lat").agg(F.count("*").alias("n_points"))
    bbox_counts = tiles.groupBy("max_points", *BOX_COLUMNS).agg(
        F.count("*").alias("n_boxes")
    )
    candidates = box_join(point_counts, box_index(bbox_counts)).groupBy("max_points")
    n_candidates = F.sum(F.col("n_points") * F.col("n_boxes"))
    return (
        places.sparkSession.range(1, numPartitions=1)
        .select(limit_col)
        .join(tile_stats, "max_points", "left")
        .join(candidates.agg(n_candidates.alias("n_candidates")), "max_points", "left")
        .select(
            "max_points",
            "n_tiles",
            "n_split_places",
            "max_level",
            "n_vertices",
            "n_candidates",
            "total_area",
        )
        .fillna(0)
    )


def measure_simplification_drift(
    places: DataFrame, points: DataFrame, tolerances: Sequence[float]
) -> DataFrame:
    """Count the points each place covers (n_before) and those it would lose or gain if simplified, per tolerance.

    The original and all simplified geometries share one index, so the points are looked up only once.
    """
    duplicates = DuplicateGroups(
        places.where(has_surface()).select("id", "geom.kind", "geom"), "kind"
    )
    originals = duplicates.originals.select("id", "geom")
    versions = originals.select(
        "*",
        F.posexplode(F.lit(list(map(float, tolerances)))).alias("number", "tolerance"),
    )
    version_bit = F.pow(2.0, F.col("number") + 1).cast("long")
    simplified = materialize(
        simplify(versions, F.col("tolerance")).withColumn("bit", version_bit)
    )
    index = ShapeIndex.of_surfaces(
        simplified.select("id", "geom", "bit").union(
            originals.withColumn("bit", F.lit(1))
        )
    )
    index = replace(index, n_versions=len(tolerances) + 1)
    bitmask_counts = (
        index.matches(points.select("point_id", "lon", "lat"))
        .groupBy("point_id", "id")
        .agg(F.bit_or("bit").alias("covering"))
        .groupBy("id", "covering")
        .count()
    )
    before = F.col("covering").bitwiseAND(1) > 0
    after = F.col("covering").bitwiseAND(F.col("bit")) > 0
    conditions = {
        "n_before": before,
        "n_lost": before & ~after,
        "n_gained": after & ~before,
    }
    counts = (
        simplified.select("id", "bit")
        .join(bitmask_counts, "id", "left")
        .groupBy("id", "bit")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    drift = simplified.withColumn("geometry", to_geojson()).join(counts, ["id", "bit"])
    return duplicates.restore(
        drift.select("tolerance", "id", "n_before", "n_lost", "n_gained", "geometry"),
        "id",
    )


def estimate_complexity_quantiles(
    places: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return approximate quantiles of vertex count and area per layer, using sketches merged across tasks."""
    quantiles_col = F.lit(list(quantiles))
    return (
        places.where(has_surface())
        .groupBy("layer")
        .agg(
            F.count("*").alias("n_places"),
            F.percentile_approx(vertex_count(), quantiles_col).alias("n_vertices"),
            F.percentile_approx(area(), quantiles_col).alias("area"),
        )
        .select(
            "layer",
            "n_places",
            F.inline(
                F.arrays_zip(quantiles_col.alias("quantile"), "n_vertices", "area")
            ),
        )
        .select("layer", "quantile", "n_places", "n_vertices", "area")
    )
