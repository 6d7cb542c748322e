"""Point-in-shape tests implemented as a join whose cost is independent of shape size.

Each shape is covered with disjoint grid cells, and cells outside it are not stored. A stored cell lists the few edges
that touch it, unclipped to avoid rounding, plus synthetic vertical edges to its east that represent the rest of the
boundary. Casting a ray eastward and counting the listed edges it crosses is then correct anywhere in the cell.

Python is only needed to build the entries, which a gazetteer can store. The lookup itself is a hash join, an explode
and an aggregation, all in generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gazetile.functions.geometry import surfaces
from gazetile.kernels.arrays import slice_by_vertex_count
from gazetile.kernels.entries import Entries, lookup_entries
from gazetile.operators.edges import (
    COVERED,
    LOCATION_COLUMNS,
    cast_rays,
    aggregate_ray_hits,
)
from gazetile.operators.grid import GridIndex, box_covers_point, cell_at
from gazetile.operators.skew import (
    repartition_by_keys,
    plan_point_partitions,
    repartition_if_small,
)
from gazetile.schemas import CELL_ENTRY


def cell_entries(
    shapes: DataFrame,
    build_entries: Callable[[pa.StructArray], Entries],
    entry_schema: StructType,
) -> DataFrame:
    """Index each `geom` with `build_entries`. Other columns are copied to every entry, so keep them to a minimum."""
    passthrough_schema = shapes.drop("geom").schema

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in slice_by_vertex_count(input_batch["geom"])
        ):
            row_indices, columns = build_entries(batch["geom"])
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices)
                        for name in passthrough_schema.names
                    },
                    **columns,
                }
            )

    entries = repartition_if_small(shapes).mapInArrow(
        index_batches, StructType([*passthrough_schema, *entry_schema])
    )
    return entries.withColumn("cell", cell_at(F.col("grid_level"), "xmin", "ymin"))


@dataclass(frozen=True)
class ShapeIndex(GridIndex):
    """A spatial index of shapes, identified by their non-geometry columns. Invalid polygons use the even-odd rule.

    Indexing `n_versions` of each shape multiplies the matches per point, so each task is assigned fewer points.
    """

    n_versions: int = field(default=1, kw_only=True)

    @staticmethod
    def entries_of(shapes: DataFrame) -> DataFrame:
        return cell_entries(shapes, lookup_entries, CELL_ENTRY)

    @classmethod
    def of_shapes(cls, shapes: DataFrame) -> Self:
        """Index the polygons, lines and points in `geom`. Stored entries are used as is."""
        if "geom" not in shapes.columns:
            return cls.of_stored(shapes.drop("shape_key"))
        return cls.of_computed(cls.entries_of(shapes))

    @classmethod
    def of_surfaces(cls, shapes: DataFrame) -> Self:
        """Like `of_shapes`, but for predicates that only polygons can satisfy."""
        return cls.of_shapes(surfaces(shapes) if "geom" in shapes.columns else shapes)

    def locate(
        self, points: DataFrame, key: str = "point_id", condition: Column | None = None
    ) -> DataFrame:
        """Return one row per point (key, lon, lat, ...) and candidate shape, with point, shape and location columns.

        A point matches at most one entry per shape, so its ray hits are aggregated in the join task without a shuffle.
        Where the index is broadcast, points are repartitioned by `key` before the join, and the result keeps that
        partitioning. A task holds aggregation state for each pair, so the task count scales with the number of points.
        """
        shape_columns = [
            name
            for name in self.entries.columns
            if name not in (*CELL_ENTRY.names, "cell")
        ]
        passthrough_columns = [name for name in points.columns if name != key]
        join_condition = (
            box_covers_point("lon", "lat")
            if condition is None
            else box_covers_point("lon", "lat") & condition
        )
        results = []
        partition_plan = plan_point_partitions(points, self.n_versions)
        for part in self.parts():
            probes = (
                repartition_by_keys(points, key, shares=partition_plan)
                if part.is_broadcast
                else points
            )
            partition_columns = [] if part.is_broadcast else ["cell", "_lane"]
            hits = cast_rays(
                part.join(
                    probes, "lon", "lat", join_condition, shares=partition_plan
                ).select("*", F.inline("edges"))
            )
            results.append(
                aggregate_ray_hits(
                    hits, [*partition_columns, key, *shape_columns], passthrough_columns
                ).drop(*partition_columns)
            )
        return reduce(DataFrame.union, results)

    def matches(
        self, points: DataFrame, predicate_column: str = COVERED, key: str = "point_id"
    ) -> DataFrame:
        """Return the point-shape pairs for which the location column `predicate_column` is true."""
        return (
            self.locate(points, key)
            .where(F.col(predicate_column))
            .drop(*LOCATION_COLUMNS)
        )
