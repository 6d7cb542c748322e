"""Skew-resistant window operations that avoid processing all of a key's rows in one task.

Rows are range-partitioned by key and sort order into evenly sized partitions (slices), so a hot key spans many of them.
Window functions run within each partition, and one row per partition is carried forward to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazetile.session import materialize


def _with_prior_partition_max(
    partitioned: DataFrame, key: str, value: Column
) -> DataFrame:
    """Add `_carried`, the maximum `value` over the key's preceding partitions.

    Only one key can cross each partition boundary, so the broadcast has fewer rows than there are shuffle partitions.
    """
    preceding_partitions = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max = (
        partitioned.groupBy(key, "slice")
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_partitions))
        .where(F.col("_carried").isNotNull())
    )
    return partitioned.join(F.broadcast(prior_max), [key, "slice"], "left")


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the partition id `slice`, and `previous`, a struct of `order_by` and `columns` from the key's preceding row.

    `previous` is null for a key's first row. `order_by` must be unique within each key.
    """
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    value = F.struct(*order_by, *columns)
    previous = F.coalesce(
        F.lag(value).over(Window.partitionBy(key, "slice").orderBy(*order_by)),
        "_carried",
    )
    return (
        _with_prior_partition_max(partitioned, key, value)
        .withColumn("previous", previous)
        .drop("_carried")
    )


def with_run_start(
    partitioned: DataFrame, key: str, order_by: Sequence[str], is_run_start: Column
) -> DataFrame:
    """Add `run` to the output of `with_previous`: the `order_by` columns of the latest row matching `is_run_start`."""
    flagged = materialize(
        partitioned.withColumn("run", F.when(is_run_start, F.struct(*order_by))).drop(
            "previous"
        )
    )
    latest_start = F.last("run", ignorenulls=True).over(
        Window.partitionBy(key, "slice").orderBy(*order_by)
    )
    return (
        _with_prior_partition_max(flagged, key, F.col("run"))
        .withColumn("run", F.coalesce(latest_start, "_carried"))
        .drop("_carried")
    )


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], value: Column, output_column: str
) -> DataFrame:
    """Add `output_column`, the exclusive prefix sum of `value` ordered by `order_by`, which must have no ties.

    Each partition sums its own rows, so only one total per partition is gathered and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    preceding_partitions = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = partitioned.groupBy("_slice").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_slice", F.sum("_total").over(preceding_partitions).alias("_offset")
    )
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.zeroifnull("_offset") + F.zeroifnull(
        F.sum(value).over(preceding_rows)
    )
    return (
        partitioned.join(F.broadcast(offsets), "_slice")
        .withColumn(output_column, prefix_sum)
        .drop("_slice", "_offset")
    )
