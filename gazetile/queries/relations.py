"""Queries for spatial relationships between places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.analytics import audits, hierarchy, twins
from gazetile.operators import overlaps
from gazetile.operators.containment import (
    find_containment_pairs,
    ancestors,
    descendants,
)
from gazetile.operators.skew import skew_aware_join
from gazetile.schemas import INPUT_SCHEMAS
from gazetile.session import new_scratch_path
from gazetile.sources.store import TableStore


def place_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """For each place in a `contains` request, return all other places it contains."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    requests = spark.read.schema(INPUT_SCHEMAS["place_requests"]).parquet(
        f"{folder}/place_requests.parquet"
    )
    requested_ids = requests.where(F.col("command") == "contains").select(
        F.col("place_id").alias("id")
    )
    child_attributes = places.select(F.col("id").alias("child_id"), "name", "layer")
    return skew_aware_join(
        descendants(places, requested_ids), child_attributes, "child_id"
    )


def place_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """For each place in a `within` request, return all other places that contain it."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    requests = spark.read.schema(INPUT_SCHEMAS["place_requests"]).parquet(
        f"{folder}/place_requests.parquet"
    )
    requested_ids = requests.where(F.col("command") == "within").select(
        F.col("place_id").alias("id")
    )
    pairs = ancestors(places, requested_ids).select("child_id", "parent_id")
    return skew_aware_join(
        pairs,
        places.select(F.col("id").alias("parent_id"), "name", "layer"),
        "parent_id",
    )


def containment_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return all containment pairs. Equal geometries appear in both directions, flagged as `mutual`."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    return output.publish(pairs=find_containment_pairs(places, ["layer"])).read("pairs")


def hierarchy_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Derive one parent per place from geometry and layer order, plus the place's depth, root and descendant count."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return hierarchy.build_hierarchy_tree(places)


def place_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build a display label for each place from its ancestors, and count the places sharing that label."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return hierarchy.build_place_labels(places)


def equal_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of places with spatially equal geometries."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return twins.find_duplicate_shapes(places)


def same_layer_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlaps within a layer, which make lookups ambiguous, and the fraction of the smaller place each covers."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return overlaps.find_same_layer_overlaps(places)


def postalcode_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map postal codes to overlapping localities, with the overlap as a fraction of each one's area."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    index = overlaps.area_index(
        places.where(F.col("layer").isin("postalcode", "locality"))
    )
    postalcodes = index.where(F.col("layer") == "postalcode")
    localities = index.where(F.col("layer") == "locality")
    return overlaps.find_overlaps(postalcodes, localities).select(
        F.col("left_id").alias("postalcode_id"),
        F.col("right_id").alias("locality_id"),
        "overlap_area",
        (F.col("overlap_area") / F.col("left_area")).alias("postalcode_share"),
        (F.col("overlap_area") / F.col("right_area")).alias("locality_share"),
    )


def place_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find adjacent places in the same layer and the length of their shared border."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    return overlaps.find_neighbours(places)


def region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each region is covered by counties and by localities."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    coverage = audits.compute_layer_coverage(places, "region", ("county", "locality"))
    return coverage.withColumnsRenamed(
        {"parent_id": "region_id", "layer": "child_layer"}
    )


def connected_landmasses(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each county to its connected component, to identify islands and coverage gaps."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    counties = places.where(F.col("layer") == "county")
    return overlaps.find_landmasses(counties).withColumnRenamed(
        "n_places", "n_counties"
    )
