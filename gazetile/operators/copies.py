"""Deduplicate shapes before a join, so that a large group of duplicates costs no more than one shape.

Shapes are either rows with `id` and `geom` columns, or stored index entries with multiple rows per shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetile.operators.skew import (
    skew_aware_join,
    repartition_by_keys,
    estimate_row_bytes,
)
from gazetile.session import materialize, materialize_with_metrics

_MEMBER_BYTES = 48

# Groups up to this size are cheaper to process without deduplication.
_SMALL_GROUP_SIZE = 8


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns, to avoid shuffling or comparing their full values."""
    return F.struct(
        F.xxhash64(F.lit(1), *cols).alias("high"),
        F.xxhash64(F.lit(2), *cols).alias("low"),
    )


def shape_key() -> Column:
    """Return the fingerprint of `geom`. Hashing ignores array boundaries, so the array sizes are included too."""
    sizes = (
        F.size("geom.polygons"),
        F.size(F.flatten("geom.polygons")),
        F.transform("geom.lines", F.size),
    )
    return fingerprint(*sizes, "geom.polygons", "geom.lines", "geom.points")


def _with_dedup_key(shapes: DataFrame, by: tuple[str, ...]) -> DataFrame:
    key = shape_key() if "geom" in shapes.columns else F.col("shape_key")
    return shapes.withColumn("_copy_key", F.struct(key.alias("geom"), *by))


def deduplicate_shapes(shapes: DataFrame, *by: str) -> DataFrame:
    """Deduplicate shapes on geometry and the `by` columns, keeping the lowest id.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most one shape per group.
    """
    rank = F.rank().over(Window.partitionBy("_copy_key").orderBy("id"))
    return (
        _with_dedup_key(shapes, by)
        .withColumn("_rank", rank)
        .where(F.col("_rank") == 1)
        .drop("_copy_key", "_rank")
    )


class DuplicateGroups:
    """Large groups of shapes with identical geometry and `by` columns, used to compute results once per group.

    `originals` holds one representative per group (the lowest id) and all ungrouped shapes. Its `n_copies` column is
    the number of shapes each one represents.
    """

    def __init__(self, shapes: DataFrame, *by: str) -> None:
        keyed = _with_dedup_key(shapes, by)
        shape_keys = (
            keyed
            if "geom" in shapes.columns
            else keyed.select("_copy_key", "id").distinct()
        )
        sizes = shape_keys.groupBy("_copy_key").agg(
            F.min("id").alias("_original"), F.count("*").alias("_size")
        )
        groups, metrics = materialize_with_metrics(
            sizes.where(F.col("_size") > _SMALL_GROUP_SIZE),
            bytes=F.sum(estimate_row_bytes(sizes)),
            n_members=F.sum("_size"),
        )
        default_count = F.lit(1).cast("long")
        self.originals = shapes.withColumn("n_copies", default_count)
        self._n_members = metrics["n_members"]
        if self._n_members:
            members = skew_aware_join(
                shape_keys.select("_copy_key", "id"),
                groups,
                "_copy_key",
                other_bytes=metrics["bytes"],
            )
            self._members = materialize(members.select("_original", "id"))
            with_groups = skew_aware_join(
                keyed, groups, "_copy_key", "left", other_bytes=metrics["bytes"]
            )
            originals = with_groups.where(F.coalesce("_original", "id") == F.col("id"))
            self.originals = originals.select(
                *shapes.columns, F.coalesce("_size", default_count).alias("n_copies")
            )

    def restore(self, results: DataFrame, *id_columns: str) -> DataFrame:
        """Expand the representative ids in each of `id_columns` into one result row per group member."""
        if not self._n_members:
            return results
        for column in id_columns:
            members = self._members.toDF(column, "_member")
            expanded = skew_aware_join(
                results,
                members,
                column,
                "left",
                other_bytes=_MEMBER_BYTES * self._n_members,
            )
            expanded = expanded.withColumn(column, F.coalesce("_member", column)).drop(
                "_member"
            )
            # The join fans out to one row per group member, so repartition to avoid skew in the next step.
            results = repartition_by_keys(expanded, *id_columns)
        return results
