"""Quadtree subdivision of complex polygons into small tiles.

A tile is keyed by (place_id, quad). Each digit of the quad identifies a quadrant of the parent tile's bounding box:
0 south-west, 1 south-east, 2 north-west, 3 north-east. Keys depend only on the geometry, so they are stable across
reruns and merges. Columns not in `schemas.TILES` are propagated to child tiles.

Vertices created by clipping are rounded, which slightly distorts sloped edges. A clipped tile therefore also stores the
place's nearby original edges in `edges`. Lookups test against those, so tiling does not affect results. The edges are
valid within the tile's `reach`, a bounding box that may be larger than the tile. The `reach` boxes of a place's tiles
cover its bounding box without overlapping, so a point on a tile boundary is resolved by exactly one tile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gazetile.functions.geometry import (
    BOX_COLUMNS,
    multipolygon,
    surfaces,
    vertex_count,
    with_bounding_box,
)
from gazetile.kernels.cutting import TILE_MARGIN, cut
from gazetile.kernels.entries import BORDER
from gazetile.operators.grid import explode_box_cells
from gazetile.operators.skew import repartition_by_keys, repartition_if_small
from gazetile.schemas import EDGES, POLYGONS, REACH_BBOX, STRING, nullable_struct

_PIECES = ArrayType(
    nullable_struct(quad=STRING, polygons=POLYGONS, edges=EDGES, reach=REACH_BBOX)
)
_RECTANGLE_POINTS = 5

# Tiles with more vertices than this are coarsely split first, and their children are redistributed across tasks.
POINTS_PER_TASK = 20_000


@dataclass(frozen=True)
class Tiling:
    """Callable that tiles places, splitting tiles with more than `max_points` vertices at levels 0 to `last_level`."""

    max_points: int = 100
    last_level: int = 50

    def __post_init__(self) -> None:
        if self.max_points < _RECTANGLE_POINTS:
            raise ValueError(
                f"No rectangle has fewer than {_RECTANGLE_POINTS} vertices, so tiling would never end."
            )

    def __call__(self, places: DataFrame, *carried: str) -> DataFrame:
        return tessellate(
            create_root_tiles(places, *carried), self.max_points, self.last_level
        )


def with_tile_metrics(tiles: DataFrame) -> DataFrame:
    """Recompute the level, complexity and bounding box from `quad` and `geom`."""
    return with_bounding_box(
        tiles.withColumns({"level": F.length("quad"), "complexity": vertex_count()})
    )


def create_root_tiles(places: DataFrame, *carried: str) -> DataFrame:
    """Create one level-0 tile per place, containing all of its polygons. Places without polygons are skipped."""
    root_tiles = surfaces(places).select(
        F.col("id").alias("place_id"), F.lit("").alias("quad"), "geom", *carried
    )
    return with_tile_metrics(
        root_tiles.withColumns(
            {"edges": F.lit(None).cast(EDGES), "reach": F.lit(None).cast(REACH_BBOX)}
        )
    )


def prepare_tiles_for_lookup(tiles: DataFrame) -> DataFrame:
    """Fill in missing `edges` and pad each tile's bounding box to the area in which its edges are valid for lookups."""

    def get_ring_edges(ring: Column) -> Column:
        n_edges = F.size(ring) - 1
        endpoints = F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges)
        return F.zip_with(
            *endpoints, lambda a, b: F.struct(a.x, a.y, b.x, b.y, F.lit(BORDER))
        )

    geom_edges = F.flatten(
        F.transform(F.flatten("geom.polygons"), get_ring_edges)
    ).cast(EDGES)
    padded_bounds = {side: F.col(side) - TILE_MARGIN for side in ("xmin", "ymin")}
    padded_bounds |= {side: F.col(side) + TILE_MARGIN for side in ("xmax", "ymax")}
    return tiles.withColumns(
        {"edges": F.coalesce("edges", geom_edges), **padded_bounds}
    )


def _may_overlap() -> Column:
    """Check for non-root tiles without a `reach`, such as manually drawn tiles."""
    return F.isnull("reach") & (F.col("quad") != "")


def tile_entries(tiles: DataFrame, *carried: str) -> DataFrame:
    """Build lookup index entries from tiles, each with the place `id` and the edges relevant to one grid cell.

    Requires no Python UDF or shuffle. `loose_quad` identifies tiles that may overlap other tiles of the same place.
    """
    xmin, ymin, xmax, ymax = map(F.col, BOX_COLUMNS)

    def may_intersect_ray(edge: Column) -> Column:
        overlaps_y_range = (F.least(edge.ay, edge.by) <= ymax) & (
            F.greatest(edge.ay, edge.by) >= ymin
        )
        return overlaps_y_range & (F.greatest(edge.ax, edge.bx) >= xmin)

    reach_bounds = (
        F.coalesce(f"reach.{side}", side).alias(side) for side in BOX_COLUMNS
    )
    loose_quad = F.when(_may_overlap(), F.col("quad")).alias("loose_quad")
    columns = (
        F.col("place_id").alias("id"),
        *carried,
        loose_quad,
        *reach_bounds,
        "edges",
    )
    lookup_tiles = (
        prepare_tiles_for_lookup(tiles)
        .select(*columns)
        .where((xmin <= xmax) & (ymin <= ymax))
    )
    return explode_box_cells(lookup_tiles, clipped=True).withColumn(
        "edges", F.filter("edges", may_intersect_ray)
    )


def _split_into_quadrants(
    tiles: DataFrame, max_points: Column, max_depth: Column
) -> DataFrame:
    """Split tiles over `max_points` into quadrants, up to `max_depth` times. Other tiles' geometry stays in the JVM."""
    needs_split = (F.col("complexity") > max_points) & (max_depth > 0)
    unsplit = F.array(
        F.struct(F.lit("").alias("quad"), "geom.polygons", "edges", "reach")
    )
    geom_args = (
        F.when(needs_split, F.col(name)) for name in ("geom.polygons", "edges")
    )
    pieces = F.arrow_udf(cut, _PIECES)(
        *geom_args, F.coalesce("reach", F.struct(*BOX_COLUMNS)), max_points, max_depth
    )
    return with_tile_metrics(
        tiles.withColumn("_pieces", F.when(needs_split, pieces).otherwise(unsplit))
        .withColumn("_piece", F.explode_outer("_pieces"))
        .where(F.col("_piece").isNotNull())
        .withColumns(
            {
                "edges": F.col("_piece.edges"),
                "reach": F.when(~_may_overlap(), F.col("_piece.reach")),
            }
        )
        .withColumns(
            {
                "quad": F.concat("quad", "_piece.quad"),
                "geom": multipolygon("_piece.polygons"),
            }
        )
        .drop("_pieces", "_piece")
    )


def split_level(tiles: DataFrame, level: int, max_points: int) -> DataFrame:
    """Replace each tile at `level` that has more than `max_points` vertices with its quadrants."""
    return _split_into_quadrants(
        repartition_if_small(tiles),
        F.lit(max_points),
        (F.col("level") == level).cast("int"),
    )


def tessellate(
    tiles: DataFrame,
    max_points: int | Column,
    last_level: int,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Subdivide tiles in a single pass, equivalent to applying `split_level` at every level up to `last_level`.

    Only the children of oversized tiles are shuffled, so that a continent-sized polygon does not cause a straggler task.
    """
    vertex_limit = F.lit(max_points)
    max_depth = last_level + 1 - F.col("level")
    is_oversized = F.col("complexity") > points_per_task
    coarse_tiles = _split_into_quadrants(
        tiles.where(is_oversized),
        F.greatest(vertex_limit, F.lit(points_per_task // 4)),
        max_depth,
    )
    balanced = repartition_if_small(tiles.where(~is_oversized)).unionByName(
        repartition_by_keys(coarse_tiles, "place_id", "quad")
    )
    return _split_into_quadrants(balanced, vertex_limit, max_depth)


def level_progress(tiles: DataFrame, max_points: int, last_level: int) -> DataFrame:
    """Count the tiles before splitting (`n_tiles`) and those over the limit (`n_over`) at each level up to `last_level`.

    The split tiles are exactly the proper prefixes of the final quads, so no level needs to be recomputed.
    """
    depths = F.sequence(F.lit(0), F.least("level", F.lit(last_level)))
    ancestry = tiles.withColumn("depth", F.explode(depths)).select(
        "place_id",
        F.left("quad", "depth").alias("quad"),
        (
            (F.col("depth") < F.length("quad")) | (F.col("complexity") > max_points)
        ).alias("over"),
    )
    distinct_tiles = ancestry.distinct().select(F.length("quad").alias("level"), "over")
    levels = tiles.sparkSession.range(last_level + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("level")
    )
    return (
        distinct_tiles.unionByName(levels, allowMissingColumns=True)
        .groupBy("level")
        .agg(F.count("over").alias("n_tiles"), F.count_if("over").alias("n_over"))
    )
