"""Point lookup and reverse geocoding queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.analytics import activity, audits, gaps
from gazetile.functions.coordinates import has_finite_coordinates, wrap_longitude
from gazetile.functions.geometry import BOX_COLUMNS, with_bounding_box
from gazetile.operators import lookup
from gazetile.operators.edges import IN_INTERIOR, STRICTLY_INSIDE
from gazetile.operators.grid import box_index, box_join
from gazetile.operators.lookup import PLACE_COLUMNS, Position
from gazetile.operators.skew import plan_point_partitions
from gazetile.operators.tiling import Tiling
from gazetile.plans import geocoding, maintenance
from gazetile.plans.shards import SHARD_DEGREES, ShardStore, write_shard_matches
from gazetile.schemas import INPUT_SCHEMAS, POSITIONS
from gazetile.session import new_scratch_path
from gazetile.sources.gazetteer import GazetteerStore
from gazetile.sources.store import TableStore

PROBE_POSITIONS = ((50.0, 1.0), (0.0, 0.0), (0.05, 31.5), (180.0, 10.0))
NEAREST_MAX_DISTANCE = 0.05
COARSE_ERROR = 0.002
LANGUAGES = ("qaa", "qab")
LOCALIZED_LAYERS = ("country", "region", "locality")


def clean_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate requests and validate coordinates. Return each status and, if valid, the normalized position."""
    requests = spark.read.schema(INPUT_SCHEMAS["lookup_requests"]).parquet(
        f"{folder}/lookup_requests.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    geocoding.clean_requests(requests, output)
    all_requests = output.read("points").unionByName(
        output.read("quarantine"), allowMissingColumns=True
    )
    return all_requests.select("request_id", "verdict", "lon", "lat")


def box_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Join points to places by bounding box, a cheap prefilter for exact geometry tests."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    index = box_index(with_bounding_box(places).select("id", "layer", *BOX_COLUMNS))
    return box_join(points, index).select("point_id", "id", "layer")


def points_within_places(spark: SparkSession, folder: str) -> DataFrame:
    """Join points to the places that contain them. Excludes boundaries but includes point and line geometries."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return (
        lookup.place_index(places)
        .matches(points, IN_INTERIOR)
        .select("point_id", *PLACE_COLUMNS)
    )


def points_on_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Join points to the places that cover them, boundaries included, using stored tiles and their index."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    tile_cells = store.update(tiles=Tiling()(places)).index_tiles().tile_cells()
    return (
        lookup.tile_index(tile_cells, places)
        .matches(points)
        .select("point_id", *PLACE_COLUMNS)
    )


def probe_lookup_methods(
    spark: SparkSession, folder: str, positions: Sequence[Position] = PROBE_POSITIONS
) -> DataFrame:
    """Smoke-test full scan, bounding box and tile lookups on a few positions, logging each method's duration."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    results, _ = geocoding.probe_methods(
        store.save(places, tiles=Tiling()(places)).load(), positions
    )
    return results


def reverse_geocode_points(spark: SparkSession, folder: str) -> DataFrame:
    """List the places strictly containing each point, from broadest to most specific. Unmatched points are kept."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    geocoding.enrich_with_places(points, places, output)
    return output.read("points").select("point_id", "n_places", "places")


def map_point_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Wrap longitudes around the antimeridian and return each point's places in display order."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    wrapped_points = points.where(has_finite_coordinates()).withColumn(
        "lon", wrap_longitude(F.col("lon"))
    )
    matches = lookup.ranked_index(places).matches(wrapped_points, STRICTLY_INSIDE)
    ordered = lookup.order_hierarchy(
        matches, shares=plan_point_partitions(wrapped_points)
    )
    placetype = F.coalesce("layer", F.lit("")).alias("placetype")
    return ordered.select(
        "point_id", "lon", "id", "name", placetype, "layer_rank", "position"
    )


def tile_seam_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find matches exactly on a seam between tiles, which an interior-only test on each tile would miss."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return lookup.find_seam_misses(points, places, Tiling()(places)).select(
        "point_id", "id", "layer", "lon", "lat"
    )


def lookup_self_test(spark: SparkSession, folder: str) -> DataFrame:
    """Look up an interior point of each place in the tiles. In a valid gazetteer, each place matches its own point."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return audits.run_lookup_self_test(places, Tiling()(places))


def build_and_look_up(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gazetteer from raw feature files and return each point's covering places, flagging boundary matches."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    points = spark.read.schema(INPUT_SCHEMAS["points"]).parquet(
        f"{folder}/points.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    return geocoding.read_matches(
        geocoding.build_and_look_up(files, points, store, output)
    )


def regeocode_after_update(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update stored matches for the staged places. Return the added and removed matches."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    match_store = geocoding.write_matches(points, places, output)
    return geocoding.patch_matches(points, staged, match_store).read("changes")


def maintain_lookup_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write an indexed gazetteer, upsert the staged places, then run point lookups and place requests against it."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    points = spark.read.schema(INPUT_SCHEMAS["points"]).parquet(
        f"{folder}/points.parquet"
    )
    requests = spark.read.schema(INPUT_SCHEMAS["place_requests"]).parquet(
        f"{folder}/place_requests.parquet"
    )
    store_path = new_scratch_path(spark, "gazetteer")
    GazetteerStore(spark, store_path).save(places, tiles=Tiling(), indexed=True)
    maintenance.upsert(GazetteerStore(spark, store_path), staged)
    return geocoding.answer_questions(
        GazetteerStore(spark, store_path), points, requests
    )


def admin_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each point with one country, region, county, locality and neighbourhood id, and names for two of them."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    geocoding.enrich_with_admin_columns(points, places, output)
    return output.read("points").drop("lon", "lat")


def nearest_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest locality within 0.05 degrees as a fallback for points outside all localities."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return gaps.find_nearest_locality(points, places, NEAREST_MAX_DISTANCE)


def localized_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's country, region and locality, with populations and names in the preferred languages."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    filtered_places = places.where(F.col("layer").isin(*LOCALIZED_LAYERS))
    return activity.localized_matches(points, filtered_places, properties, LANGUAGES)


def approx_reverse_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each point's regions in a compact stored index. May be wrong within 0.002 degrees of a boundary."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    regions = places.where(F.col("layer") == "region").select("id", "geom")
    index_store = geocoding.write_lookup_index(regions, output, COARSE_ERROR)
    return (
        geocoding.read_lookup_index(index_store)
        .matches(points)
        .select("point_id", F.col("id").alias("region_id"))
    )


def shard_gazetteer(
    spark: SparkSession, folder: str, side: float = SHARD_DEGREES
) -> DataFrame:
    """Partition places into map shards and look up the points. Return area and point count per shard and place."""
    points = spark.read.schema(POSITIONS).parquet(f"{folder}/points.parquet")
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    shards = ShardStore(spark, new_scratch_path(spark, "shards")).save(places, side)
    matches = write_shard_matches(
        points, shards, TableStore(spark, new_scratch_path(spark, "output"))
    ).read("matches")
    join_keys = ["shard_x", "shard_y", "id"]
    point_counts = matches.groupBy(*join_keys).agg(F.count("*").alias("n_points"))
    return (
        shards.contents().join(point_counts, join_keys, "left").fillna({"n_points": 0})
    )


def refresh_shards(
    spark: SparkSession, folder: str, side: float = SHARD_DEGREES
) -> DataFrame:
    """Upsert staged places into stored shards. Return current area and outcome for each old or new shard-place pair."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    shards = (
        ShardStore(spark, new_scratch_path(spark, "shards"))
        .save(places, side)
        .refresh(staged)
    )
    join_keys = ["shard_x", "shard_y", "id"]
    joined = (
        shards.contents()
        .select(*join_keys, "area")
        .join(shards.read("changes"), join_keys, "full")
    )
    return joined.fillna({"area": 0.0, "outcome": "kept"})
