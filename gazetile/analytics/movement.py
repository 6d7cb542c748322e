"""Trajectory analytics over each device's time-ordered points. The data may be arbitrarily skewed by device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.functions.coordinates import has_finite_coordinates
from gazetile.functions.geometry import surfaces
from gazetile.functions.times import MICROS_PER_SECOND
from gazetile.operators.copies import DuplicateGroups
from gazetile.operators.lookup import (
    with_lowest_id_per_layer,
    surface_index,
    with_place_ids,
)
from gazetile.operators.relations import covered_lengths, outline_index
from gazetile.operators.sequences import with_previous, with_run_start
from gazetile.session import run_concurrently, materialize

TRACK_ORDER = ("ts", "point_id")
# A leg counts towards a place only if its length within that place exceeds this many degrees.
MIN_TRAVEL_DISTANCE = 1e-9


def filter_trackable_points(points: DataFrame) -> DataFrame:
    """Keep points with finite coordinates, a device id and a timestamp."""
    return points.where(has_finite_coordinates()).dropna(subset=["device_id", "ts"])


def _tag_points_with_place(
    points: DataFrame, places: DataFrame, layer: str
) -> DataFrame:
    tagged = with_lowest_id_per_layer(filter_trackable_points(points), places, [layer])
    return tagged.select(
        "device_id", *TRACK_ORDER, F.col(f"{layer}_id").alias("place_id")
    )


def sessionize_visits(
    points: DataFrame,
    places: DataFrame,
    layer: str = "locality",
    max_gap_seconds: int = 1800,
) -> DataFrame:
    """Group each device's consecutive points in the same place of `layer` into visits.

    A gap longer than `max_gap_seconds` or a point outside the place ends the visit.
    """
    lagged = with_previous(
        _tag_points_with_place(points, places, layer),
        "device_id",
        TRACK_ORDER,
        ["place_id"],
    )
    exceeds_max_gap = (
        F.unix_micros("ts") - F.unix_micros("previous.ts")
        > max_gap_seconds * MICROS_PER_SECOND
    )
    is_visit_start = (
        ~F.col("previous.place_id").eqNullSafe(F.col("place_id")) | exceeds_max_gap
    )
    return (
        with_run_start(
            lagged.where(F.col("place_id").isNotNull()),
            "device_id",
            TRACK_ORDER,
            is_visit_start,
        )
        .groupBy(
            F.col("run.point_id").alias("first_point_id"),
            "device_id",
            F.col("place_id").alias(f"{layer}_id"),
        )
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("n_points"),
        )
    )


def compute_flows(
    points: DataFrame, places: DataFrame, layer: str = "region"
) -> DataFrame:
    """Aggregate origin-destination flows between places in `layer`, ignoring unmatched points.

    Returns from_id, to_id, n_moves, n_devices and mean_seconds.
    """
    tagged = _tag_points_with_place(points, places, layer).where(
        F.col("place_id").isNotNull()
    )
    elapsed_micros = F.unix_micros("ts") - F.unix_micros("previous.ts")
    return (
        with_previous(tagged, "device_id", TRACK_ORDER, ["place_id"])
        .where(F.col("previous.place_id") != F.col("place_id"))
        .groupBy(
            F.col("previous.place_id").alias("from_id"),
            F.col("place_id").alias("to_id"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("device_id").alias("n_devices"),
            (F.avg(elapsed_micros) / MICROS_PER_SECOND).alias("mean_seconds"),
        )
    )


def build_legs(
    points: DataFrame,
    max_gap_seconds: int = 1800,
    max_jump: float = 1.0,
    *extra_cols: str,
) -> DataFrame:
    """Build segments (id, device_id, ax, ay, bx, by) between a device's consecutive points, keyed by the end point's id.

    Pairs are skipped if they share a position, are more than `max_gap_seconds` apart, or differ by more than `max_jump`
    in either coordinate. `extra_cols` come from the end point, and `previous` holds the start point's values.
    """
    lagged = with_previous(
        filter_trackable_points(points),
        "device_id",
        TRACK_ORDER,
        ["lon", "lat", *extra_cols],
    )
    elapsed_micros = F.unix_micros("ts") - F.unix_micros("previous.ts")
    max_delta = F.greatest(
        *(F.abs(F.col(axis) - F.col(f"previous.{axis}")) for axis in ("lon", "lat"))
    )
    legs = lagged.where(
        (elapsed_micros <= max_gap_seconds * MICROS_PER_SECOND)
        & (max_delta > 0)
        & (max_delta <= max_jump)
    )
    aliases = {
        "point_id": "id",
        "previous.lon": "ax",
        "previous.lat": "ay",
        "lon": "bx",
        "lat": "by",
    }
    return legs.select(
        *(F.col(old).alias(new) for old, new in aliases.items()),
        "device_id",
        "previous",
        *extra_cols,
    )


def aggregate_travel_by_place(
    points: DataFrame,
    places: DataFrame,
    max_gap_seconds: int = 1800,
    max_jump: float = 1.0,
) -> DataFrame:
    """Aggregate the legs from `build_legs` by place: id, n_legs, n_devices, n_through and length in degrees.

    Legs are split at boundaries, and a leg along a shared boundary counts for both places. `n_through` counts legs
    with neither endpoint in the place, which a point count would miss. Places with no legs get zeros.
    """
    duplicates = DuplicateGroups(surfaces(places.select("id", "geom")))
    shapes = duplicates.originals.select("id", "geom")

    def build_legs_with_place_ids() -> DataFrame:
        track_points = filter_trackable_points(points).select(
            "device_id", *TRACK_ORDER, "lon", "lat"
        )
        legs = build_legs(
            with_place_ids(track_points, surface_index(shapes, ["id"])),
            max_gap_seconds,
            max_jump,
            "place_ids",
        )
        return materialize(
            legs.withColumn(
                "place_ids", F.concat("place_ids", "previous.place_ids")
            ).drop("previous")
        )

    intersections = covered_lengths(
        *run_concurrently(
            points.sparkSession,
            build_legs_with_place_ids,
            lambda: outline_index(shapes),
        )
    )
    totals = (
        intersections.where(F.col("length") > MIN_TRAVEL_DISTANCE)
        .groupBy(F.col("shape_id").alias("id"))
        .agg(
            F.count("*").alias("n_legs"),
            F.count_distinct("device_id").alias("n_devices"),
            F.count_if(~F.array_contains("place_ids", F.col("shape_id"))).alias(
                "n_through"
            ),
            F.sum("length").alias("length"),
        )
    )
    return (
        places.select("id")
        .join(duplicates.restore(totals, "id"), "id", "left")
        .fillna(0)
    )
