"""Spatial join implemented as an equi-join on the cells of a multi-level grid.

Each index entry belongs to one cell on one level. A position is looked up once per populated level, so the join
produces no duplicate pairs and needs no deduplication. Large shapes are indexed on coarse levels and small shapes on
fine levels, which limits both the entries per shape and the candidates per position.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, batched
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetile.functions.geometry import BOX_COLUMNS
from gazetile.kernels.cells import FANOUT, FINEST_LEVEL
from gazetile.operators.skew import (
    PartitionSizing,
    skew_aware_join,
    broadcast_limit,
    estimate_row_bytes,
    salted_join,
    repartition_if_small,
)
from gazetile.session import materialize_with_metrics

BITS_PER_AXIS = 27

# One cell at this level spans the whole map. Size metrics for coarser levels are aggregated into this level.
WORLD_LEVEL = -3
MAP_LEVELS = range(WORLD_LEVEL, FINEST_LEVEL + 1)

# Maximum number of bounding boxes in a filter pushed down to Parquet.
MAX_PUSHDOWN_BOXES = 32

# Approximate upper bound on the bytes of index entries per task when a join has a fixed task count.
_ENTRY_BYTES_PER_TASK = 128 << 20


def cell_key(level: Column, column: Column, row: Column) -> Column:
    """Pack a cell into a long join key. Keys of cells far off the map may collide, which only adds candidates."""
    mask = 2**BITS_PER_AXIS - 1
    return (
        F.shiftleft(level.cast("long"), 2 * BITS_PER_AXIS)
        .bitwiseOR(F.shiftleft(column.bitwiseAND(mask), BITS_PER_AXIS))
        .bitwiseOR(row.bitwiseAND(mask))
    )


def cell_at(level: Column, x: Column | str, y: Column | str) -> Column:
    """Return the key of the cell at `level` that contains the position (`x`, `y`)."""
    x, y = (F.col(axis) if isinstance(axis, str) else axis for axis in (x, y))
    scale = F.pow(float(FANOUT), level)
    return cell_key(level, F.floor(x * scale), F.floor(y * scale))


def with_cells(
    df: DataFrame,
    x: str,
    y: str,
    levels: Iterable[int],
    max_level: Column | int = FINEST_LEVEL,
) -> DataFrame:
    """Explode each row into one row per level, up to its `max_level`, adding the `cell` that contains its position."""
    scales = F.array(
        *(F.struct(F.lit(level), F.lit(float(FANOUT) ** level)) for level in levels)
    )
    column, row = (F.floor(F.col(axis) * F.col("_scale")) for axis in (x, y))
    return (
        df.select("*", F.inline(scales).alias("_level", "_scale"))
        .where(F.col("_level") <= max_level)
        .withColumn("cell", cell_key(F.col("_level"), column, row))
        .drop("_level", "_scale")
    )


def box_covers_point(x: Column | str, y: Column | str) -> Column:
    """Test whether the bounding box covers a position, boundary included. Never true for null, NaN or infinity."""
    x, y = (F.col(axis) if isinstance(axis, str) else axis for axis in (x, y))
    return x.between(F.col("xmin"), F.col("xmax")) & y.between(
        F.col("ymin"), F.col("ymax")
    )


def box_pushdown_filter(
    boxes: Iterable[Sequence[float]], box_columns: Sequence[str] = BOX_COLUMNS
) -> Column:
    """Build a Parquet row group pruning filter that keeps at least the rows whose bounding box intersects `boxes`.

    Long lists are merged into at most `MAX_PUSHDOWN_BOXES` larger boxes, so an exact filter must be applied afterwards.
    """
    xmin, ymin, xmax, ymax = map(F.col, box_columns)
    sorted_boxes = sorted(map(tuple, boxes))
    predicates = []
    for group in batched(
        sorted_boxes, max(-(-len(sorted_boxes) // MAX_PUSHDOWN_BOXES), 1)
    ):
        west, south, east, north = (
            agg(coords) for agg, coords in zip((min, min, max, max), zip(*group))
        )
        predicates.append(
            (xmin <= east) & (xmax >= west) & (ymin <= north) & (ymax >= south)
        )
    return reduce(operator.or_, predicates, F.lit(False))


def explode_box_cells(boxes: DataFrame, clipped: bool = False) -> DataFrame:
    """Explode each row into one row per cell that its bounding box intersects.

    Uses the finest level whose cells are at least half the size of the box, which yields at most nine cells.
    If `clipped`, each output row's box is clipped to its cell.
    """
    xmin, ymin, xmax, ymax = map(F.col, BOX_COLUMNS)
    extent = F.greatest(
        (xmax - xmin) / 2, (ymax - ymin) / 2, F.lit(float(FANOUT) ** -FINEST_LEVEL)
    )
    scale = F.pow(float(FANOUT), "grid_level")
    column = F.col("_column")
    row = F.col("_row")
    clipped_box = {
        "xmin": F.greatest(xmin, column / scale),
        "xmax": F.least(xmax, (column + 1) / scale),
    }
    clipped_box |= {
        "ymin": F.greatest(ymin, row / scale),
        "ymax": F.least(ymax, (row + 1) / scale),
    }
    return (
        boxes.withColumn(
            "grid_level", F.floor(-F.log(float(FANOUT), extent)).cast("int")
        )
        .withColumn(
            "_column",
            F.explode(F.sequence(F.floor(xmin * scale), F.floor(xmax * scale))),
        )
        .withColumn(
            "_row", F.explode(F.sequence(F.floor(ymin * scale), F.floor(ymax * scale)))
        )
        .withColumns(
            {
                "cell": cell_key(F.col("grid_level"), column, row),
                **(clipped_box if clipped else {}),
            }
        )
        .drop("_column", "_row")
    )


@dataclass(frozen=True)
class GridIndex:
    """Spatial index of entries with `grid_level`, `cell` and bounding box columns, plus each level's size in bytes."""

    entries: DataFrame
    level_bytes: dict[int, int]

    @classmethod
    def of_stored(cls, entries: DataFrame) -> Self:
        """Build an index over entries that are cheap to rescan."""
        return cls(
            entries,
            dict(
                entries.groupBy("grid_level")
                .agg(F.sum(estimate_row_bytes(entries)))
                .collect()
            ),
        )

    @classmethod
    def of_computed(cls, entries: DataFrame) -> Self:
        """Materialize entries to shared storage and build an index over them."""
        sized = entries.withColumn("_bytes", estimate_row_bytes(entries))
        level = F.greatest("grid_level", F.lit(WORLD_LEVEL))
        n_bytes = F.col("_bytes")
        byte_totals = F.array(
            *(F.sum(F.when(level == map_level, n_bytes)) for map_level in MAP_LEVELS)
        )
        materialized, metrics = materialize_with_metrics(
            sized, bytes=byte_totals, levels=F.collect_set("grid_level")
        )
        level_bytes = {
            level: metrics["bytes"][max(level - WORLD_LEVEL, 0)]
            for level in metrics["levels"]
        }
        return cls(materialized.drop("_bytes"), level_bytes)

    def where(self, condition: Column) -> Self:
        """Filter the index entries. Sizes are recomputed only if the unfiltered index was too large to broadcast."""
        entries = self.entries.where(condition)
        return (
            replace(self, entries=entries)
            if self.is_broadcast
            else self.of_stored(entries)
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the whole index fits within the broadcast limit, so that probing it needs no shuffle."""
        return sum(self.level_bytes.values()) <= broadcast_limit(
            self.entries.sparkSession
        )

    def parts(self) -> list[Self]:
        """Split the index into the smallest levels that fit in one broadcast, followed by the remaining levels.

        Coarse levels are small and have hot join keys.
        """
        levels = sorted(self.level_bytes, key=self.level_bytes.get)
        limit = broadcast_limit(self.entries.sparkSession)
        n_broadcast = sum(
            total <= limit
            for total in accumulate(self.level_bytes[level] for level in levels)
        )
        if n_broadcast in (0, len(levels)):
            return [self]
        return [
            type(self)(
                self.entries.where(F.col("grid_level").isin(group)),
                {n: self.level_bytes[n] for n in group},
            )
            for group in (levels[:n_broadcast], levels[n_broadcast:])
        ]

    def join(
        self,
        df: DataFrame,
        x: str,
        y: str,
        condition: Column,
        max_level: Column | int = FINEST_LEVEL,
        shares: PartitionSizing | None = None,
    ) -> DataFrame:
        """Run `probe` as a single join, keeping the join key `cell` and, for a shuffle join, the salt column `_lane`.

        If `shares` is given, the shuffle uses at least `shares.n_tasks` tasks.
        """
        levels = sorted(self.level_bytes, key=self.level_bytes.get) or [0]
        if self.is_broadcast:
            # Sort by cell so that consecutive rows probe the same entries, improving CPU cache locality.
            df = df.sortWithinPartitions(cell_at(F.lit(levels[-1]), x, y))
        probes = with_cells(df, x, y, levels, max_level)
        if self.is_broadcast:
            return skew_aware_join(
                probes,
                self.entries,
                "cell",
                "inner",
                condition,
                sum(self.level_bytes.values()),
            )
        if shares is not None:
            n_tasks = sum(self.level_bytes.values()) // _ENTRY_BYTES_PER_TASK + 1
            shares = shares._replace(n_tasks=max(shares.n_tasks, n_tasks))
        return salted_join(
            probes,
            self.entries,
            "cell",
            "inner",
            condition,
            keep_lane=True,
            shares=shares,
        )

    def probe(
        self,
        df: DataFrame,
        x: str,
        y: str,
        condition: Column,
        max_level: Column | int = FINEST_LEVEL,
    ) -> DataFrame:
        """Join `df` to the entries that share a cell with the position (x, y) and satisfy `condition`.

        Levels within the broadcast limit are broadcast, and the rest use a salted shuffle join. `max_level` is the
        finest level searched for each row.
        """
        joined = (
            part.join(df, x, y, condition, max_level).drop("cell", "_lane")
            for part in self.parts()
        )
        return reduce(DataFrame.union, joined)


def box_index(boxes: DataFrame) -> GridIndex:
    """Index rows with bounding box columns, such as places or tiles. Pass only the columns that lookups need."""
    return GridIndex.of_computed(explode_box_cells(boxes))


def box_join(points: DataFrame, index: GridIndex) -> DataFrame:
    """Join each point (lon, lat) exactly once to every indexed row whose bounding box covers it."""
    return index.probe(
        repartition_if_small(points), "lon", "lat", box_covers_point("lon", "lat")
    ).drop("grid_level")
