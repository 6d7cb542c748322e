"""Reverse geocoding: find the places that contain each point in a table (point_id, lon, lat, ...).

Functions that build an index from `places` accept either rows with a `geom` column or a gazetteer's stored `cells`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetile import schemas
from gazetile.functions.geometry import shape_columns
from gazetile.functions.layers import layer_rank
from gazetile.operators.copies import DuplicateGroups, deduplicate_shapes
from gazetile.operators.edges import (
    COVERED,
    IN_INTERIOR,
    ON_BORDER,
    STRICTLY_INSIDE,
    cast_rays,
    locate_in_own_shape,
    aggregate_ray_hits,
)
from gazetile.operators.grid import box_covers_point
from gazetile.operators.shapes import ShapeIndex
from gazetile.operators.skew import (
    PartitionSizing,
    broadcast_limit,
    repartition_for_grouping,
    repartition_by_keys,
    plan_point_partitions,
    estimate_row_bytes,
    salted_join,
    repartition_if_small,
)
from gazetile.operators.tiling import prepare_tiles_for_lookup, tile_entries
from gazetile.session import run_concurrently, materialize

PLACE_COLUMNS = ("id", "name", "layer")

Position = tuple[float, float]


def place_index(places: DataFrame) -> ShapeIndex:
    """Index untiled geometries of any type. Matches include id, name and layer."""
    return ShapeIndex.of_shapes(places.select(*PLACE_COLUMNS, *shape_columns(places)))


def surface_index(
    places: DataFrame, columns: Sequence[str] = PLACE_COLUMNS
) -> ShapeIndex:
    """Index untiled surfaces. Matches include `columns`."""
    return ShapeIndex.of_surfaces(places.select(*columns, *shape_columns(places)))


def ranked_index(places: DataFrame, *columns: str) -> ShapeIndex:
    """Index untiled surfaces for lookups that sort matches. Matches include id, name, layer, layer_rank and `columns`."""
    return surface_index(
        places.withColumn("layer_rank", layer_rank()),
        (*PLACE_COLUMNS, "layer_rank", *columns),
    )


def layer_index(places: DataFrame, layers: Sequence[str], *columns: str) -> ShapeIndex:
    """Index the surfaces in `layers` for lowest-id lookups, keeping only the lowest id per layer and identical shape."""
    selected = places.where(F.col("layer").isin(*layers)).select(
        "id", "layer", *columns, *shape_columns(places)
    )
    return ShapeIndex.of_surfaces(deduplicate_shapes(selected, "layer"))


def weighted_index(places: DataFrame) -> ShapeIndex:
    """Build a deduplicated `ranked_index` in which each entry represents `n_copies` identical places."""
    return ranked_index(
        DuplicateGroups(
            places.select(*PLACE_COLUMNS, *shape_columns(places)), "layer"
        ).originals,
        "n_copies",
    )


@dataclass(frozen=True)
class TileIndex(ShapeIndex):
    """Index of tiles. A point falls within the lookup bounds of only one tile per place, so it matches a place once.

    Matches need deduplication only if some tile was created manually and has no such bounds, as marked by `loose_quad`.
    `names` is a lookup table within the broadcast limit that is joined to the matches on `id`.
    """

    names: DataFrame | None = None

    def matches(
        self, points: DataFrame, predicate: str = COVERED, key: str = "point_id"
    ) -> DataFrame:
        matched = super().matches(points, predicate, key)
        if "loose_quad" in self.entries.columns:
            matched = matched.drop("loose_quad").distinct()
        if self.names is None:
            return matched
        return matched.join(F.broadcast(self.names), "id").select(
            *matched.columns, *self.names.drop("id").columns
        )


def tile_index(tiles: DataFrame, places: DataFrame | None = None) -> TileIndex:
    """Index tiles or a gazetteer's stored `tile_cells`.

    Matches include the place id, plus its name and layer if `places` is given.
    """
    entries = materialize(tile_entries(tiles)) if "geom" in tiles.columns else tiles
    entries = entries.select("id", "loose_quad", *shape_columns(entries))
    names = None if places is None else places.select(*PLACE_COLUMNS)
    index, is_disjoint, name_bytes = run_concurrently(
        tiles.sparkSession,
        lambda: TileIndex.of_stored(entries),
        entries.where(F.isnotnull("loose_quad")).isEmpty,
        lambda: (
            None
            if names is None
            else names.agg(F.sum(estimate_row_bytes(names))).first()[0]
        ),
    )
    entries = entries.drop("loose_quad") if is_disjoint else entries
    if name_bytes is None or name_bytes <= broadcast_limit(tiles.sparkSession):
        return replace(index, entries=entries, names=names)
    # Join the names to the entries, since there are usually far fewer entries to shuffle than matches.
    return TileIndex.of_stored(salted_join(entries, names, "id"))


def finite_positions(positions: Iterable[Position]) -> list[Position]:
    """Return the distinct positions whose coordinates are both finite."""
    valid_positions = (
        xy for xy in positions if None not in xy and all(map(math.isfinite, xy))
    )
    return list(dict.fromkeys((float(lon), float(lat)) for lon, lat in valid_positions))


def _position_array(positions: Iterable[Position], in_box_only: bool) -> Column:
    """Build an array of (x, y) from a single JSON literal, so that the query plan stays small regardless of length."""
    array_col = F.from_json(
        F.lit(json.dumps([{"x": x, "y": y} for x, y in finite_positions(positions)])),
        schemas.POINTS,
    )
    return (
        F.filter(array_col, lambda position: box_covers_point(position.x, position.y))
        if in_box_only
        else array_col
    )


def scan_positions(
    places: DataFrame,
    positions: Iterable[Position],
    predicate: str = IN_INTERIOR,
    use_boxes: bool = False,
) -> DataFrame:
    """Return (lon, lat, id, name, layer) matches for a list of positions, using one scan of the places and no index.

    Tests every edge of every place or, with `use_boxes`, only of places whose bounding box covers the position.
    """
    candidates = repartition_if_small(places).select(
        *PLACE_COLUMNS, "geom", _position_array(positions, use_boxes).alias("positions")
    )
    located = locate_in_own_shape(
        candidates.where(F.size("positions") > 0), PLACE_COLUMNS
    )
    return located.where(F.col(predicate)).select("lon", "lat", *PLACE_COLUMNS)


def scan_tiles(tiles: DataFrame, positions: Iterable[Position]) -> DataFrame:
    """Return (lon, lat, id) for each position and each place that covers it, using one scan of the tiles."""
    candidates = prepare_tiles_for_lookup(tiles).select(
        "*", F.inline(_position_array(positions, in_box_only=True)).alias("lon", "lat")
    )
    located = aggregate_ray_hits(
        cast_rays(candidates.select("*", F.inline("edges"))),
        ["lon", "lat", "place_id", "quad"],
    )
    return (
        located.where(F.col(COVERED))
        .select("lon", "lat", F.col("place_id").alias("id"))
        .distinct()
    )


def summarize_matches(
    points: DataFrame,
    index: ShapeIndex,
    predicate: str = COVERED,
    key: str = "point_id",
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over each point's matching places as columns.

    To avoid joining back, each point is unioned with its matches as an extra row whose place columns are null. The
    aggregates must ignore that row, and an unmatched point gets their value for an empty input.
    Like the lookup, the aggregation uses one task per planned partition of the points.
    """
    matches = index.matches(points.select(key, "lon", "lat"), predicate, key).drop(
        "lon", "lat"
    )
    aliases = {name: f"_own_{name}" for name in points.columns if name != key}
    sizing = plan_point_partitions(points)
    point_rows = (
        repartition_by_keys(points, key, shares=sizing)
        if index.is_broadcast
        else points
    )
    return (
        repartition_for_grouping(
            matches.unionByName(
                point_rows.withColumnsRenamed(aliases), allowMissingColumns=True
            ),
            sizing,
            key,
        )
        .groupBy(key)
        .agg(
            *(
                F.first(alias, ignorenulls=True).alias(name)
                for name, alias in aliases.items()
            ),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*points.columns, *aggregates)
    )


def reverse_geocode(
    points: DataFrame,
    index: ShapeIndex,
    predicate: str = STRICTLY_INSIDE,
    key: str = "point_id",
) -> DataFrame:
    """Add `n_places` and `places`, an array of each point's (id, name, placetype) from least to most specific.

    The index must be a `ranked_index`.
    """
    placetype = F.coalesce("layer", F.lit("")).alias("placetype")
    match = F.when(F.isnotnull("id"), F.struct("layer_rank", "id", "name", placetype))
    summarized = summarize_matches(
        points, index, predicate, key, places=F.sort_array(F.collect_list(match))
    )
    places = F.arrays_zip("places.id", "places.name", "places.placetype")
    return summarized.select(
        *points.columns, F.size("places").alias("n_places"), places.alias("places")
    )


def with_place_ids(
    points: DataFrame,
    index: ShapeIndex,
    predicate: str = COVERED,
    key: str = "point_id",
) -> DataFrame:
    """Add `place_ids`, the ids of each point's matching places in ascending order."""
    return summarize_matches(
        points, index, predicate, key, place_ids=F.sort_array(F.collect_list("id"))
    )


def most_specific_place(points: DataFrame, index: ShapeIndex) -> DataFrame:
    """Add `n_places` and the id, name and layer of the covering place in the most specific layer.

    Ties are broken by lowest id. The index must be a `weighted_index`.
    """
    best = F.min(
        F.when(
            F.isnotnull("id"),
            F.struct((-F.col("layer_rank")).alias("width"), *PLACE_COLUMNS),
        )
    )
    summarized = summarize_matches(
        points, index, n_places=F.zeroifnull(F.sum("n_copies")).cast("int"), best=best
    )
    return summarized.select(
        *points.columns, "n_places", *(f"best.{name}" for name in PLACE_COLUMNS)
    )


def with_lowest_id_per_layer(
    points: DataFrame, places: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Add a `<layer>_id` column per layer with the lowest id among that layer's places that cover the point."""
    min_ids = {
        f"{layer}_id": F.min(F.when(F.col("layer") == layer, F.col("id")))
        for layer in layers
    }
    return summarize_matches(points, layer_index(places, layers), **min_ids)


def order_hierarchy(
    matches: DataFrame, key: str = "point_id", shares: PartitionSizing | None = None
) -> DataFrame:
    """Add `position`, ranking each point's matches from a `ranked_index` from least to most specific.

    Unlisted layers have rank -1 and sort first. Ties are broken by id. If `shares` is the `plan_point_partitions` result
    for the query points, each task sorts only the matches for one partition of the points.
    """
    position = F.row_number().over(Window.partitionBy(key).orderBy("layer_rank", "id"))
    return repartition_for_grouping(matches, shares, key).withColumn(
        "position", position
    )


def find_seam_misses(
    points: DataFrame, places: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Find matches that testing only tile interiors would miss: points on a tile boundary but inside the untiled place."""
    duplicates = DuplicateGroups(places.select("id", "layer", "geom"), "layer")
    original_ids = duplicates.originals.select(F.col("id").alias("place_id"))
    split_tiles = tiles.where(F.col("level") > 0).join(original_ids, "place_id", "semi")
    tiled_index, untiled_index = run_concurrently(
        points.sparkSession,
        lambda: ShapeIndex.of_shapes(split_tiles.select("place_id", "quad", "geom")),
        lambda: surface_index(duplicates.originals, ("id", "layer")),
    )
    on_tile_border = materialize(
        tiled_index.matches(points, ON_BORDER).drop("quad").distinct()
    )
    located = untiled_index.locate(
        on_tile_border, condition=F.col("place_id") == F.col("id")
    )
    return duplicates.restore(
        located.where(F.col(STRICTLY_INSIDE)).select(*points.columns, "id", "layer"),
        "id",
    )
