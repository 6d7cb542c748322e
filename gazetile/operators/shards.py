"""Clipping of surfaces to a grid of square shards, each of which can serve lookups independently.

Shard (x, y) is the square whose south-west corner is (x * shard_size, y * shard_size). It includes every place whose
surface intersects that square, boundary included. A point belongs to exactly one shard, found by floor-dividing its
coordinates by the shard size.

Like a tile, a clipped surface retains the place's original nearby edges, so clipping never changes a lookup result.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gazetile.functions.geometry import BOX_COLUMNS, multipolygon
from gazetile.kernels.cutting import cut_along_grid
from gazetile.operators.skew import repartition_by_keys, repartition_if_small
from gazetile.operators.tiling import (
    Tiling,
    with_tile_metrics,
    create_root_tiles,
    tessellate,
)
from gazetile.schemas import EDGES, LONG, POLYGONS, REACH_BBOX, nullable_struct
from gazetile.session import materialize

# The inclusive range of shards that a piece may touch on each axis.
_SPAN = nullable_struct(**dict.fromkeys(BOX_COLUMNS, LONG))
_PIECES = ArrayType(
    nullable_struct(span=_SPAN, polygons=POLYGONS, edges=EDGES, reach=REACH_BBOX)
)
# Larger places are first split into blocks of at most this many shards per axis, then repartitioned across tasks.
_SHARDS_PER_TASK = 4


def shard_number(coordinate: str, shard_size: float) -> Column:
    """Return the largest integer n such that n * `shard_size` does not exceed a finite coordinate.

    The quotient needs a correction because floating-point division can round up.
    """
    estimate = F.floor(F.col(coordinate) / shard_size).cast("double")
    value = F.col(coordinate)
    return F.floor(
        estimate
        - (estimate * shard_size > value).cast("int")
        + ((estimate + 1) * shard_size <= value).cast("int")
    )


def _split_pieces(pieces: DataFrame, shard_size: float, max_span: int) -> DataFrame:
    """Split pieces that span more than `max_span` shards. The geometry of smaller pieces never leaves the JVM."""

    @F.arrow_udf(_PIECES)
    def clip_to_grid(polygons: pa.Array, edges: pa.Array, spans: pa.Array) -> pa.Array:
        return cut_along_grid(polygons, edges, spans, shard_size, max_span)

    span, reach = F.col("span"), F.col("reach")
    needs_split = F.greatest(span.xmax - span.xmin, span.ymax - span.ymin) >= max_span
    parts = clip_to_grid(
        *(
            F.when(needs_split, F.col(name))
            for name in ("geom.polygons", "edges", "span")
        )
    )
    unsplit = F.array(F.struct(span, "geom.polygons", "edges", reach))
    part = F.col("_part")
    bound_fns = F.greatest, F.greatest, F.least, F.least
    reach_intersection = F.struct(
        *(fn(part.reach[name], reach[name]) for fn, name in zip(bound_fns, BOX_COLUMNS))
    )
    return (
        pieces.withColumn("_parts", F.when(needs_split, parts).otherwise(unsplit))
        .withColumn("_part", F.explode_outer("_parts"))
        .where(part.isNotNull())
        .withColumns(
            {
                "span": part.span,
                "edges": part.edges,
                "reach": reach_intersection.cast(REACH_BBOX),
            }
        )
        .withColumn("geom", multipolygon("_part.polygons"))
        .drop("_parts", "_part")
    )


def shard_tiles(
    places: DataFrame, shard_size: float, tiling: Tiling = Tiling()
) -> DataFrame:
    """Tile each place within each shard. Every tile includes the place's name and layer, plus shard_x and shard_y.

    A place that only touches a shard gets a single tile with no polygons, which serves lookups on the shard boundary.
    """
    if not 0 < shard_size < math.inf:
        raise ValueError(f"The side of a shard must be positive: {shard_size}")
    shard_size = float(shard_size)
    # A bounding box that starts on a grid line also touches the preceding shard.
    first_shard = (-shard_number(f"_negated_{axis}", shard_size) - 1 for axis in "xy")
    span = F.struct(
        *first_shard, shard_number("xmax", shard_size), shard_number("ymax", shard_size)
    ).cast(_SPAN)
    root_tiles = create_root_tiles(repartition_if_small(places), "name", "layer")
    pieces = (
        root_tiles.withColumns(
            {f"_negated_{axis}": -F.col(f"{axis}min") for axis in "xy"}
        )
        .withColumns({"span": span, "reach": F.struct(*BOX_COLUMNS).cast(REACH_BBOX)})
        .select(*root_tiles.columns, "span")
    )
    blocks = repartition_by_keys(
        _split_pieces(pieces, shard_size, _SHARDS_PER_TASK), "place_id", "span"
    )
    clipped = _split_pieces(blocks, shard_size, 1).withColumns(
        {"shard_x": F.col("span.xmin"), "shard_y": F.col("span.ymin")}
    )
    return tessellate(
        materialize(with_tile_metrics(clipped.drop("span"))),
        tiling.max_points,
        tiling.last_level,
    )
