"""Queries that repair, simplify, index and tile geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.analytics import tuning
from gazetile.functions.geojson import to_geojson
from gazetile.functions.geometry import (
    BOX_COLUMNS,
    area,
    perimeter,
    vertex_count,
    with_bounding_box,
)
from gazetile.operators.repair import find_invalid
from gazetile.operators.tiling import Tiling, level_progress, create_root_tiles
from gazetile.plans import steps
from gazetile.schemas import INPUT_SCHEMAS
from gazetile.session import new_scratch_path
from gazetile.sources.gazetteer import GazetteerStore
from gazetile.sources.store import TableStore

COARSE_TOLERANCE = 0.1
FINE_TOLERANCE = 0.0001
BORDER_TOLERANCE = 0.01
FIRST_SPLIT_MAX_POINTS = 200
REPORTED_LEVELS = 30
COMPARED_LIMITS = (50, 100, 200)
QUANTILES = (0.5, 0.9, 0.99)


def find_invalid_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged places with invalid geometry, each with one validation error and its location."""
    staged_places = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    invalid_places = find_invalid(staged_places)
    return invalid_places.select(
        "id", "layer", vertex_count().alias("n_vertices"), "reason", "x", "y"
    )


def repair_places(spark: SparkSession, folder: str) -> DataFrame:
    """Repair staged places and return each one's original validity, measurements and resulting geometry."""
    staged_places = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    steps.repair_places(staged_places, store)
    return (
        store.places()
        .join(store.read("repaired").withColumn("repaired", F.lit(True)), "id", "left")
        .select(
            "id",
            F.isnull("repaired").alias("was_valid"),
            area().alias("area"),
            perimeter().alias("perimeter"),
            F.size("geom.polygons").alias("n_polygons"),
            to_geojson().alias("geometry"),
        )
    )


def simplify_places(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each place independently at a 0.1-degree tolerance and report vertex counts before and after."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    simplified = steps.simplify_places(places, store, COARSE_TOLERANCE).places()
    return simplified.join(
        places.select("id", vertex_count().alias("n_before")), "id"
    ).select(
        "id",
        "n_before",
        F.col("n_vertices").alias("n_after"),
        F.size(F.flatten("geom.polygons")).alias("n_rings"),
        to_geojson().alias("geometry"),
    )


def realign_simplified_borders(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify places at a 0.01-degree tolerance, preserving shared borders and containment within parents."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    simplified = steps.simplify_places(
        places, store, BORDER_TOLERANCE, keep_borders=True
    ).places()
    return simplified.join(
        places.select("id", vertex_count().alias("n_before")), "id"
    ).select(
        "id",
        "layer",
        "n_before",
        F.col("n_vertices").alias("n_after"),
        area().alias("area"),
        to_geojson().alias("geometry"),
    )


def simplification_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points each place would lose and gain when simplified at a fine and a coarse tolerance."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    points = spark.read.schema(INPUT_SCHEMAS["points"]).parquet(
        f"{folder}/points.parquet"
    )
    return tuning.measure_simplification_drift(
        places, points, (FINE_TOLERANCE, COARSE_TOLERANCE)
    )


def approx_complexity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper quantiles of vertex count and area per layer."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return tuning.estimate_complexity_quantiles(places, QUANTILES)


def build_box_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write a bounding box index of the places and return each place's indexed bounding box."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    index = steps.write_box_index(with_bounding_box(places), output)
    return index.entries.select("id", *BOX_COLUMNS).distinct()


def _tile_listing(store: GazetteerStore) -> DataFrame:
    return store.tiles().select(
        "place_id", "quad", "level", "complexity", area().alias("area"), *BOX_COLUMNS
    )


def start_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the root (level 0) tile of each place that has polygons."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    return _tile_listing(steps.start_tiles(places, store))


def split_tiles_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tiles after splitting only level 0, using a limit of 200 vertices."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    steps.start_tiles(places, store)
    return _tile_listing(
        steps.split_tiles(store.tiles(), store, 0, FIRST_SPLIT_MAX_POINTS)
    )


def tessellate_places(spark: SparkSession, folder: str) -> DataFrame:
    """Tessellate all places into tiles of at most 100 vertices."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    return _tile_listing(steps.finish_tiles(create_root_tiles(places), store))


def tile_level_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report tiling convergence as the number of tiles and split tiles at each level from 0 to 30."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    tiling = Tiling(last_level=REPORTED_LEVELS)
    return level_progress(tiling(places), tiling.max_points, tiling.last_level)


def compare_tile_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare storage and lookup costs for tile limits of 50, 100 and 200 vertices."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    points = spark.read.schema(INPUT_SCHEMAS["points"]).parquet(
        f"{folder}/points.parquet"
    )
    return tuning.compare_tile_limits(places, points, COMPARED_LIMITS)
