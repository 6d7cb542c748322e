"""Data quality queries that check a gazetteer against its own properties or another gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazetile.analytics import audits, changes, hierarchy
from gazetile.schemas import INPUT_SCHEMAS

MIN_SIMILARITY = 0.5


def diff_gazetteers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare staged and stored places by id to show what would be added or changed."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    return changes.diff_places(places, staged)


def measure_boundary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For each staged geometry update, report whether the boundary actually moves and the area gained and lost."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    return changes.find_boundary_changes(places, staged)


def find_staged_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged places with new ids that share most of their area with a stored place in the same layer."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    staged = spark.read.schema(INPUT_SCHEMAS["staged_places"]).parquet(
        f"{folder}/staged_places.parquet"
    )
    return changes.find_likely_duplicates(places, staged, MIN_SIMILARITY)


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing or inconsistent rows between places and properties. The result is empty for a valid gazetteer."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    return audits.find_integrity_problems(places, properties)


def property_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the property keys in each layer, with their JSON types and frequencies."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    return audits.profile_properties(places, properties)


def audit_declared_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each place is contained in the parent declared in its properties."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    return audits.audit_declared_parents(places, properties)


def audit_reported_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Check each place's reported area and label position against its geometry."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    return audits.audit_reported_geometry(places, properties)


def declared_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each place's declared parents to the root, exposing broken references and cycles."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    return hierarchy.build_declared_lineage(places, properties)


def resolve_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each superseded id in the feature files to its final replacement id."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    return hierarchy.resolve_superseded(files)
