"""Streaming queries that process all available input and return a snapshot of the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazetile.analytics.audits import summarize_places
from gazetile.operators.lookup import PLACE_COLUMNS
from gazetile.operators.tiling import Tiling
from gazetile.schemas import INPUT_SCHEMAS
from gazetile.session import new_scratch_path
from gazetile.sources.dataset import read_stream
from gazetile.sources.gazetteer import GazetteerStore
from gazetile.sources.store import TableStore
from gazetile.streaming import points, service
from gazetile.streaming.features import apply_feature_stream


def serve_lookup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return one lookup response per request, deduplicating redelivered requests."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    requests = read_stream(
        spark, f"{folder}/lookup_requests.parquet", "lookup_requests"
    )
    service.serve_lookups(requests, places, output).awaitTermination()
    return output.read("replies")


def stream_request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly service metrics for request volume, unparseable coordinates and empty responses."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    requests = read_stream(
        spark, f"{folder}/lookup_requests.parquet", "lookup_requests"
    )
    service.watch_health(requests, places, output).awaitTermination()
    return output.read("health")


def stream_geocode_points(spark: SparkSession, folder: str) -> DataFrame:
    """Reverse geocode each point to the most specific place that covers it."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    point_stream = read_stream(spark, f"{folder}/points.parquet", "points")
    points.geocode_points(point_stream, places, output).awaitTermination()
    geocoded_points = output.read("points")
    return geocoded_points.select("point_id", "n_places", *PLACE_COLUMNS)


def stream_hourly_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count points and distinct devices per hour and country."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    point_stream = read_stream(spark, f"{folder}/points.parquet", "points")
    points.count_hourly_by_country(point_stream, places, output).awaitTermination()
    return output.read("counts")


def stream_geofence_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return a geofence event for each time a device enters or exits a locality."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    point_stream = read_stream(spark, f"{folder}/points.parquet", "points")
    points.report_geofence_events(point_stream, places, output).awaitTermination()
    return points.read_geofence_events(output).withColumnRenamed(
        "place_id", "locality_id"
    )


def stream_place_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count the devices in each place based on their last known position."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    point_stream = read_stream(spark, f"{folder}/points.parquet", "points")
    points.track_occupancy(point_stream, places, output).awaitTermination()
    return output.read("occupancy")


def stream_feature_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all upserts and deletes from the feature file stream and return the stored places."""
    places = spark.read.schema(INPUT_SCHEMAS["places"]).parquet(
        f"{folder}/places.parquet"
    )
    properties = spark.read.schema(INPUT_SCHEMAS["place_properties"]).parquet(
        f"{folder}/place_properties.parquet"
    )
    store = GazetteerStore(spark, new_scratch_path(spark, "gazetteer"))
    feature_stream = read_stream(
        spark, f"{folder}/feature_files.parquet", "feature_files"
    )
    store.save(places, properties, Tiling()(places))
    apply_feature_stream(feature_stream, store).awaitTermination()
    return summarize_places(store.load()).select(*PLACE_COLUMNS, "path", "tiled_area")
