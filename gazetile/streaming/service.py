"""Streaming jobs over raw lookup service requests (request_id, requested_at, lon_text, lat_text, ...).

Redelivered requests are deduplicated by id in Spark's state store. Duplicates can arrive arbitrarily late, so the
state is unbounded and is therefore stored in RocksDB.

`places` may be rows with a `geom`, or a gazetteer's stored `cells`. For a large index, each micro-batch reads only
the part it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gazetile.functions.coordinates import is_within_world_bounds
from gazetile.functions.geometry import shape_columns
from gazetile.functions.times import utc_hour
from gazetile.operators.copies import DuplicateGroups
from gazetile.operators.edges import STRICTLY_INSIDE
from gazetile.operators.lookup import (
    ranked_index,
    reverse_geocode,
    summarize_matches,
    surface_index,
)
from gazetile.operators.requests import parse_positions_lenient
from gazetile.operators.shapes import ShapeIndex
from gazetile.sources.store import TableStore, Transaction
from gazetile.streaming.indexes import make_batch_index_factory
from gazetile.streaming.sink import update_running_totals, start_sink


def serve_lookups(
    requests: DataFrame,
    places: DataFrame,
    output: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per request to `replies` with its coordinates, matching place ids and JSON reply."""
    get_batch_index = make_batch_index_factory(places, ranked_index)

    def append_replies(batch_df: DataFrame, transaction: Transaction) -> None:
        parsed_df = parse_positions_lenient(batch_df).select("request_id", "lon", "lat")
        geocoded_df = reverse_geocode(
            parsed_df, get_batch_index(parsed_df), key="request_id"
        )
        replies_df = geocoded_df.withColumns(
            {"place_ids": F.sort_array("places.id"), "reply": F.to_json("places")}
        )
        transaction.append(
            "replies",
            replies_df.select("request_id", "lon", "lat", "place_ids", "reply"),
        )

    return start_sink(
        requests.dropDuplicates(["request_id"]),
        output,
        append_replies,
        interval,
        appended={"replies": None},
    )


def watch_health(
    requests: DataFrame,
    places: DataFrame,
    output: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of total, unparseable, out-of-range and unmatched requests in the `health` table."""

    def build_deduplicated_index(places_df: DataFrame) -> ShapeIndex:
        return surface_index(
            DuplicateGroups(
                places_df.select("id", *shape_columns(places_df))
            ).originals,
            ["id"],
        )

    get_batch_index = make_batch_index_factory(places, build_deduplicated_index)

    def update_health_metrics(batch_df: DataFrame, transaction: Transaction) -> None:
        parsed_df = parse_positions_lenient(batch_df).select(
            "request_id", "requested_at", "defaulted", "lon", "lat"
        )
        counts_df = (
            summarize_matches(
                parsed_df,
                get_batch_index(parsed_df),
                STRICTLY_INSIDE,
                "request_id",
                n_places=F.count("id"),
            )
            .groupBy(utc_hour("requested_at").alias("hour_start"))
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if("defaulted").alias("n_defaulted"),
                F.count_if(~is_within_world_bounds()).alias("n_out_of_range"),
                F.count_if(F.col("n_places") == 0).alias("n_empty"),
            )
        )
        update_running_totals(output, transaction, "health", counts_df, ["hour_start"])

    return start_sink(
        requests.dropDuplicates(["request_id"]), output, update_health_metrics, interval
    )
