"""Lookup indexes for streaming jobs, with a per-batch cost that scales with batch size rather than index size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gazetile.functions.geometry import z_order
from gazetile.operators.patches import (
    PATCH,
    level_for_size,
    prune_by_points,
    patch_level,
    with_patch,
)
from gazetile.operators.shapes import ShapeIndex
from gazetile.operators.skew import rebalance_for_write
from gazetile.session import new_scratch_path
from gazetile.sources.store import TableStore

# Micro-batches are small, so patches built specifically for streaming are at most 8 degrees wide.
_COARSEST_LEVEL = -1


def make_batch_index_factory(
    places: DataFrame, build_index: Callable[[DataFrame], ShapeIndex]
) -> Callable[[DataFrame], ShapeIndex]:
    """Return a function mapping a batch of points (lon, lat) to an index equivalent to `build_index(places)` for them.

    If `places` holds cells partitioned by patch, each batch reads only the patches it needs. Otherwise, the index is
    built once at startup, then broadcast if it is small enough or else written to scratch space partitioned by patch.
    """
    if patch_level(places.schema) is None:
        spark = places.sparkSession
        index = build_index(places)
        if index.is_broadcast:
            return lambda points: index
        level = level_for_size(spark, sum(index.level_bytes.values()))
        entries_with_patch = with_patch(
            index.entries,
            _COARSEST_LEVEL if level is None else max(level, _COARSEST_LEVEL),
        )
        cells = rebalance_for_write(
            entries_with_patch, PATCH, z_order()
        ).sortWithinPartitions(PATCH, z_order())
        places = (
            TableStore(spark, new_scratch_path(spark, "index"))
            .publish(cells=cells)
            .read("cells")
        )
        return lambda points: ShapeIndex.of_stored(
            prune_by_points(places, points).select(*index.entries.columns)
        )
    return lambda points: build_index(prune_by_points(places, points))
