"""Partition pruning and predicate pushdown for stored spatial indexes.

A large index is partitioned by `patch`, the coarse grid cell containing each entry. An entry coarser than a patch uses
its own cell as the partition key. A query is mapped to the patches it touches, and joining on them lets Spark skip all
other partitions at run time (dynamic partition pruning), so a query can include any number of points or places. Rows
within a partition are sorted along a space-filling curve, so filtering on a few bounding boxes around the query lets
Parquet skip most pages, even in a dense patch.

A small index is not partitioned. Broadcasting it in full is cheaper than working out which parts to read.
"""

from __future__ import annotations

from itertools import groupby, takewhile
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gazetile.functions.coordinates import has_finite_coordinates
from gazetile.functions.geometry import BOX_COLUMNS
from gazetile.kernels.cells import FANOUT
from gazetile.operators.grid import (
    BITS_PER_AXIS,
    MAP_LEVELS,
    MAX_PUSHDOWN_BOXES,
    WORLD_LEVEL,
    cell_at,
    cell_key,
    box_pushdown_filter,
    with_cells,
)
from gazetile.session import materialize, materialize_with_metrics

PATCH = "patch"
PATCH_BYTES = "spark.gazetile.patchBytes"

_DEFAULT_PATCH_BYTES = 1 << 20
_MAP_AREA = 360 * 180
# Patches are 64, 8 or 1 degrees wide, and coordinates are clamped to `_COORDINATE_LIMIT`. This keeps the patch count
# below 270,000, so a list of patches can always be broadcast.
_PATCH_LEVELS = (-2, -1, 0)
_COORDINATE_LIMIT = 256.0
# The coarsest of these levels covers the map with only four cells.
_ENVELOPE_LEVELS = range(WORLD_LEVEL, 3)
# Up to this many points, their exact cells are also broadcast to filter the index further.
_SMALL_POINT_COUNT = 100_000


def level_for_size(spark: SparkSession, n_bytes: int) -> int | None:
    """Return the finest grid level whose patches reach the target size, or None if the table is too small for any."""
    n_patches = n_bytes / int(spark.conf.get(PATCH_BYTES, str(_DEFAULT_PATCH_BYTES)))
    return max(
        (
            level
            for level in _PATCH_LEVELS
            if _MAP_AREA * FANOUT ** (2 * level) <= n_patches
        ),
        default=None,
    )


def patch_level(schema: StructType) -> int | None:
    """Return the grid level of a table's patches, or None if it is not partitioned by patch."""
    return schema[PATCH].metadata.get("grid_level") if PATCH in schema.names else None


def _clamp_coordinate(name: str) -> Column:
    return F.least(
        F.greatest(name, F.lit(-_COORDINATE_LIMIT)), F.lit(_COORDINATE_LIMIT - 1)
    )


def with_patch(entries: DataFrame, level: int | None) -> DataFrame:
    """Add the `patch` partition column with `level` in its metadata, or drop the column if `level` is None."""
    if level is None:
        return entries.drop(PATCH)
    clamped_level = F.greatest(F.least("grid_level", F.lit(level)), F.lit(WORLD_LEVEL))
    keyed_entries = entries.withColumn(
        PATCH,
        cell_at(clamped_level, _clamp_coordinate("xmin"), _clamp_coordinate("ymin")),
    )
    return keyed_entries.withMetadata(PATCH, {"grid_level": level})


def _envelope_columns(west: str, south: str, east: str, north: str) -> list[Column]:
    bounds = F.min(west), F.min(south), F.max(east), F.max(north)
    return [bound.alias(name) for bound, name in zip(bounds, BOX_COLUMNS)]


def _collect_envelopes(boxes: DataFrame) -> list[tuple]:
    """Collect envelopes covering `boxes`, one per grid cell, at the finest level that fits in a pushdown filter."""
    cells = with_cells(
        boxes.withColumns(
            {"x": _clamp_coordinate("xmin"), "y": _clamp_coordinate("ymin")}
        ),
        "x",
        "y",
        _ENVELOPE_LEVELS,
    )
    envelopes = cells.groupBy("cell").agg(*_envelope_columns(*BOX_COLUMNS)).dropna()
    level = F.shiftright("cell", 2 * BITS_PER_AXIS).alias("level")
    coarsest = (
        envelopes.select(level, *BOX_COLUMNS)
        .orderBy("level")
        .take(len(_ENVELOPE_LEVELS) * MAX_PUSHDOWN_BOXES + 1)
    )
    by_level = (
        [row[1:] for row in rows] for _, rows in groupby(coarsest, itemgetter(0))
    )
    return [
        [],
        *takewhile(
            lambda level_boxes: len(level_boxes) <= MAX_PUSHDOWN_BOXES, by_level
        ),
    ][-1]


def prune_by_boxes(table: DataFrame, boxes: DataFrame) -> DataFrame:
    """Prune a stored table with bounding box columns to a superset of the rows that intersect any of `boxes`.

    `boxes` is evaluated more than once.
    """
    candidates = table.where(box_pushdown_filter(_collect_envelopes(boxes)))
    if (level := patch_level(table.schema)) is None:
        return candidates
    cell_bounds = (
        F.floor(_clamp_coordinate(name) * F.pow(float(FANOUT), "level")).alias(name)
        for name in BOX_COLUMNS
    )
    patches = (
        # Dynamic partition pruning only applies if this side of the join has a filter.
        boxes.where(F.col("xmin") <= F.col("xmax"))
        .withColumn("level", F.explode(F.lit(list(range(WORLD_LEVEL, level + 1)))))
        .select("level", *cell_bounds)
        .distinct()
        .withColumn("column", F.explode(F.sequence("xmin", "xmax")))
        .withColumn("row", F.explode(F.sequence("ymin", "ymax")))
        .select(cell_key(F.col("level"), F.col("column"), F.col("row")).alias(PATCH))
        .distinct()
    )
    return candidates.join(F.broadcast(patches), PATCH, "semi")


def prune_by_points(entries: DataFrame, points: DataFrame) -> DataFrame:
    """Prune a stored index to a superset of the entries that contain any of the points (lon, lat).

    A table that is not partitioned by patch is returned unchanged.
    """
    if (level := patch_level(entries.schema)) is None:
        return entries
    finite_points = points.where(has_finite_coordinates()).select("lon", "lat")
    by_patch = finite_points.groupBy(
        cell_at(F.lit(level), _clamp_coordinate("lon"), _clamp_coordinate("lat")).alias(
            PATCH
        )
    )
    envelopes = by_patch.agg(
        *_envelope_columns("lon", "lat", "lon", "lat"), F.count("*").alias("n_points")
    )
    envelopes, metrics = materialize_with_metrics(envelopes, n_points=F.sum("n_points"))
    candidates = prune_by_boxes(entries, envelopes)
    if (metrics["n_points"] or 0) > _SMALL_POINT_COUNT:
        return candidates
    cells = (
        with_cells(finite_points, "lon", "lat", MAP_LEVELS)
        .select("cell", F.lit(True).alias("_asked"))
        .distinct()
    )
    flagged = candidates.join(F.broadcast(cells), "cell", "left")
    return materialize(
        flagged.where(F.col("_asked") | (F.col("grid_level") < WORLD_LEVEL)).drop(
            "_asked"
        )
    )
