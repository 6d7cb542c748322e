"""Streaming jobs that match position reports (point_id, device_id, ts, lon, lat) against a static set of places.

`places` may be rows with a `geom`, or a gazetteer's stored `cells`, which let a job start without Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gazetile.analytics.movement import TRACK_ORDER, filter_trackable_points
from gazetile.functions.coordinates import has_finite_coordinates
from gazetile.functions.times import utc_day, utc_hour
from gazetile.operators.copies import DuplicateGroups
from gazetile.operators.lookup import (
    most_specific_place,
    surface_index,
    weighted_index,
    with_place_ids,
)
from gazetile.operators.sequences import with_previous
from gazetile.operators.shapes import ShapeIndex
from gazetile.operators.skew import skew_aware_join
from gazetile.session import run_concurrently, materialize, materialize_with_metrics
from gazetile.sources.store import TableStore, Transaction
from gazetile.streaming.devices import with_last_seen
from gazetile.streaming.indexes import make_batch_index_factory
from gazetile.streaming.sink import update_running_totals, start_sink


def _build_id_index(places: DataFrame) -> ShapeIndex:
    return surface_index(places, ["id"])


def geocode_points(
    points: DataFrame,
    places: DataFrame,
    output: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every report to `points`, with its number of covering places and the most specific one. Stateless."""
    get_batch_index = make_batch_index_factory(places, weighted_index)

    def process_batch(batch: DataFrame, changes: Transaction) -> None:
        changes.append("points", most_specific_place(batch, get_batch_index(batch)))

    return start_sink(
        points, output, process_batch, interval, appended={"points": None}
    )


def count_hourly_by_country(
    points: DataFrame,
    places: DataFrame,
    output: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `counts`: point and exact distinct device counts per UTC hour and country (null if unmatched).

    The `seen` table holds distinct (hour, country, device) keys partitioned by day. A batch reads only its own days.
    """
    get_batch_index = make_batch_index_factory(
        places.where(F.col("layer") == "country"), _build_id_index
    )
    group_keys = ["hour_start", "country_id"]

    def process_batch(batch: DataFrame, changes: Transaction) -> None:
        device_counts, metrics = materialize_with_metrics(
            with_place_ids(batch, get_batch_index(batch))
            .select(
                utc_hour("ts").alias("hour_start"),
                F.explode_outer("place_ids").alias("country_id"),
                "device_id",
            )
            .groupBy(
                utc_day("hour_start").alias("day"),
                F.struct(*group_keys, "device_id").alias("sighting"),
            )
            .agg(F.count("*").alias("n_points")),
            days=F.collect_set(F.unix_date("day")),
        )
        sightings = device_counts.where(F.col("sighting.device_id").isNotNull()).select(
            "sighting", "day"
        )
        stored_sightings = output.read_like("seen", sightings).where(
            F.unix_date("day").isin(metrics["days"])
        )
        changes.append(
            "seen",
            sightings.join(stored_sightings, "sighting", "anti"),
            partition_by="day",
        )
        point_deltas = device_counts.select(
            "sighting.*", "n_points", F.lit(0).alias("n_devices")
        )
        device_deltas = changes.written("seen").select("sighting.*", F.lit(0), F.lit(1))
        deltas = point_deltas.union(device_deltas).drop("device_id")
        update_running_totals(output, changes, "counts", deltas, group_keys)

    return start_sink(
        points.where(has_finite_coordinates() & F.isnotnull("ts")),
        output,
        process_batch,
        interval,
        appended={"seen": None},
    )


def track_occupancy(
    points: DataFrame,
    places: DataFrame,
    output: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `last_positions` per device, and `occupancy`: how many devices were last seen in each place, and when.

    Spark's state store holds each device's latest report, so a batch geocodes and writes one point per device in it.
    `last_positions` is keyed by `device_id`, and represents each group of duplicate places by its lowest id.
    """
    duplicate_groups = DuplicateGroups(places)
    get_batch_index = make_batch_index_factory(
        duplicate_groups.originals, _build_id_index
    )
    layers = places.select("id", "layer").distinct()
    latest_points = (
        filter_trackable_points(points)
        .groupBy("device_id")
        .agg(F.max(F.struct(*TRACK_ORDER, "lon", "lat")).alias("newest"))
    )

    def process_batch(batch: DataFrame, changes: Transaction) -> None:
        updated_positions = with_place_ids(batch, get_batch_index(batch))
        unchanged_positions = output.read_like(
            "last_positions", updated_positions, "device_id"
        ).join(batch, "device_id", "anti")
        run_concurrently(
            output.spark,
            lambda: changes.withdraw(batch.select("device_id")),
            lambda: changes.append("last_positions", updated_positions),
        )
        occupancy = (
            unchanged_positions.unionByName(changes.written("last_positions"))
            .select(F.explode("place_ids").alias("id"), "ts")
            .groupBy("id")
            .agg(F.count("*").alias("n_devices"), F.max("ts").alias("latest_ts"))
        )
        changes.replace(
            "occupancy", layers.join(duplicate_groups.restore(occupancy, "id"), "id")
        )

    table_keys = {"last_positions": "device_id"}
    return start_sink(
        latest_points.select("device_id", "newest.*"),
        output,
        process_batch,
        interval,
        "update",
        table_keys,
    )


def _get_adjacent_stored_points(
    new_points: DataFrame, last_seen: DataFrame, store: TableStore
) -> DataFrame:
    """Return stored points, including each new point's predecessor and successor, with `before` as `stored_before`.

    An in-order point only needs its device's last seen point. A late point's neighbors fall on the same day or on the
    device's nearest active days before and after it, so only those day partitions are read.
    """
    point_columns = ["device_id", *TRACK_ORDER, "place_ids"]
    day = F.col("day")
    previous_active_day = F.array_max(
        F.filter("days", lambda active_day: active_day < day)
    )
    next_active_day = F.array_min(F.filter("days", lambda active_day: active_day > day))
    device_days, metrics = materialize_with_metrics(
        new_points.groupBy("device_id", "day")
        .agg(F.min(F.struct(*TRACK_ORDER)).alias("since"))
        .join(last_seen, "device_id")
        .where(F.col("since") < F.struct(*TRACK_ORDER))
        .select(
            "device_id",
            F.explode(
                F.array_compact(F.array(previous_active_day, day, next_active_day))
            ).alias("day"),
        )
        .select(F.struct("device_id", "day").alias("device_day"))
        .distinct(),
        days=F.collect_set(F.unix_date("device_day.day")),
    )
    tracks = store.read("tracks", key="point_id").where(
        F.unix_date("day").isin(metrics["days"])
    )
    stored_points = skew_aware_join(
        tracks.withColumn("device_day", F.struct("device_id", "day")),
        device_days,
        "device_day",
        "semi",
    )
    candidates = stored_points.select(*point_columns, "before").unionByName(
        last_seen.select(*point_columns), allowMissingColumns=True
    )
    return candidates.groupBy(*point_columns).agg(
        F.max("before").alias("stored_before")
    )


def report_geofence_events(
    points: DataFrame,
    places: DataFrame,
    output: TableStore,
    interval: str | None = None,
    layer: str = "locality",
) -> StreamingQuery:
    """Record when each device enters or exits a place of `layer`. Read the result with `read_geofence_events`.

    A late report is inserted into its device's track in event-time order, which can change the next report's events.
    Those are tombstoned and rewritten. `tracks` stores the places of each point and its predecessor, and Spark's state
    store holds each device's latest point and active days, so a report's cost does not depend on how late it is.
    """
    get_batch_index = make_batch_index_factory(
        places.where(F.col("layer") == layer), _build_id_index
    )
    point_columns = ["device_id", *TRACK_ORDER, "place_ids"]

    def process_batch(batch: DataFrame, changes: Transaction) -> None:
        geocoded = materialize(
            with_place_ids(batch, get_batch_index(batch)).select(*point_columns, "days")
        )
        new_points = geocoded.where(F.isnull("days")).select(
            *point_columns, utc_day("ts").alias("day")
        )
        last_seen = geocoded.where(F.isnotnull("days"))

        null_stored_before = F.lit(None).cast("array<long>").alias("stored_before")
        track = new_points.select(
            *point_columns, null_stored_before, F.lit(True).alias("is_new")
        )
        if output.has("tracks"):
            track = track.unionByName(
                _get_adjacent_stored_points(new_points, last_seen, output).withColumn(
                    "is_new", F.lit(False)
                )
            )
        has_stale_events = F.col("previous.is_new") & (
            F.col("before") != F.col("stored_before")
        )
        changed_points = materialize(
            with_previous(track, "device_id", TRACK_ORDER, ["place_ids", "is_new"])
            .withColumn("before", F.coalesce("previous.place_ids", F.array()))
            .where(F.col("is_new") | has_stale_events)
            .select(*point_columns, "before", "is_new")
        )
        transitions = {
            "enter": F.array_except("place_ids", "before"),
            "exit": F.array_except("before", "place_ids"),
        }
        events = (
            changed_points.withColumns(transitions)
            .unpivot(["point_id", "device_id", "ts"], list(transitions), "event", "ids")
            .select(
                "point_id",
                "device_id",
                "ts",
                F.explode("ids").alias("place_id"),
                "event",
            )
        )
        run_concurrently(
            output.spark,
            lambda: changes.withdraw(
                changed_points.where(~F.col("is_new")).select("point_id")
            ),
            lambda: changes.append(
                "tracks",
                changed_points.select(
                    *point_columns, "before", utc_day("ts").alias("day")
                ),
                "day",
            ),
            lambda: changes.append("events", events),
        )

    table_keys = {"tracks": "point_id", "events": "point_id"}
    return start_sink(
        with_last_seen(filter_trackable_points(points)),
        output,
        process_batch,
        interval,
        appended=table_keys,
    )


def read_geofence_events(store: TableStore) -> DataFrame:
    """Read the current geofence events (point_id, device_id, ts, place_id, event), excluding tombstoned ones."""
    return store.read("events", key="point_id")
