"""Skew-aware joins and partitioning, with size estimation for broadcast joins."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from gazetile.functions import named
from gazetile.session import materialize, get_parallelism
from gazetile.sources.filesystem import StoragePath

MAX_BROADCAST_BYTES = "spark.gazetile.maxBroadcastBytes"
ROWS_PER_TASK = "spark.gazetile.rowsPerTask"
POINTS_PER_TASK = "spark.gazetile.pointsPerTask"
MIN_BYTES_PER_CORE = "spark.gazetile.minBytesPerCore"
BYTES_PER_WRITE_TASK = "spark.gazetile.bytesPerWriteTask"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_ROWS_PER_TASK = 1_000_000
_DEFAULT_POINTS_PER_TASK = 125_000
_DEFAULT_BYTES_PER_CORE = 32 << 20
_DEFAULT_BYTES_PER_WRITE_TASK = 32 << 20

# Approximate lower bound on the on-disk size of a point's key and coordinates.
_POINT_BYTES = 16

_SAMPLES_PER_SALT = 200
# Unsalted keys are hash partitioned and can collide, so limit each salt to a fraction of the target partition size.
_SALTS_PER_PARTITION = 4
# Hot keys are tracked by hash bucket, which bounds the size of the lookup table regardless of how many there are.
HOT_KEY_BUCKETS = 1 << 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size per join in bytes, or -1 if Spark's automatic broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def _fixed_width_bytes(data_type: DataType) -> int | None:
    """Return the estimated size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, StructType):
        sizes = [_fixed_width_bytes(field.dataType) for field in data_type]
        return None if None in sizes else 16 + sum(sizes)
    return None if isinstance(data_type, (StringType, BinaryType, ArrayType)) else 8


def _variable_width_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _fixed_width_bytes(f.dataType)
                or _variable_width_bytes(value[f.name], f.dataType)
                for f in data_type
            ),
            16,
        )
    if not isinstance(data_type, ArrayType):
        return F.zeroifnull(F.octet_length(value)).cast("long") + 16
    if element_bytes := _fixed_width_bytes(data_type.elementType):
        return F.zeroifnull(F.array_size(value)).cast("long") * element_bytes + 24
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        value,
        zero,
        lambda acc, item: acc + _variable_width_bytes(item, data_type.elementType),
    )
    return F.zeroifnull(total) + 24


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row of `df` in a broadcast table."""
    fixed_bytes = sum(_fixed_width_bytes(field.dataType) or 0 for field in df.schema)
    variable_bytes = (
        _variable_width_bytes(named(f.name), f.dataType)
        for f in df.schema
        if not _fixed_width_bytes(f.dataType)
    )
    return sum(variable_bytes, F.lit(32 + fixed_bytes).cast("long"))


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`. Inputs of unknown size are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and (checkpoint := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            n_bytes += StoragePath(df.sparkSession, checkpoint.get()).size()
        else:
            n_bytes += int(str(leaf.stats().sizeInBytes()))
    return n_bytes


def _is_small(df: DataFrame) -> bool:
    """Check whether the input files of `df` are small enough that Spark would leave cores idle.

    This only affects the partition count. Hot keys are salted the same way regardless of input size.
    """
    bytes_per_core = int(
        df.sparkSession.conf.get(MIN_BYTES_PER_CORE, str(_DEFAULT_BYTES_PER_CORE))
    )
    return _input_bytes(df) < get_parallelism(df.sparkSession) * bytes_per_core


class PartitionSizing(NamedTuple):
    """Explicit partition sizing for rows that need far more memory to process than their shuffle size suggests."""

    n_tasks: int
    rows_per_task: int


def plan_point_partitions(points: DataFrame, weight: int = 1) -> PartitionSizing | None:
    """Return the partition sizing for a lookup of `points`, or None if they fit in one task.

    Only large inputs are scanned for a row count. Each point counts as `weight` regular points.
    """
    spark = points.sparkSession
    points_per_task = max(
        int(spark.conf.get(POINTS_PER_TASK, str(_DEFAULT_POINTS_PER_TASK))) // weight, 1
    )
    if (
        _input_bytes(points) <= points_per_task * _POINT_BYTES
        or (n_points := points.count()) <= points_per_task
    ):
        return None
    return PartitionSizing(
        max(-(-n_points // points_per_task), get_parallelism(spark)), points_per_task
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input by its first column to use all cores. Large inputs are not shuffled."""
    return (
        df.repartition(get_parallelism(df.sparkSession), df.columns[0])
        if _is_small(df)
        else df
    )


def repartition_by_keys(
    df: DataFrame, *keys: str, shares: PartitionSizing | None = None
) -> DataFrame:
    """Repartition by `keys` for downstream reuse, preventing small inputs from being coalesced into a few partitions."""
    if shares is not None:
        return df.repartition(shares.n_tasks, *keys)
    return (
        df.repartition(get_parallelism(df.sparkSession), *keys)
        if _is_small(df)
        else df.repartition(*keys)
    )


def repartition_for_grouping(
    df: DataFrame, shares: PartitionSizing | None, *keys: str
) -> DataFrame:
    """Repartition before grouping by `keys`, so parallelism is not capped by the session's shuffle partition count.

    Data that is already partitioned this way is not reshuffled. If `shares` is None, partitioning is left to Spark.
    """
    return df if shares is None else repartition_by_keys(df, *keys, shares=shares)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so columns containing them are cast to string."""
    return F.xxhash64(
        *(
            named(f.name).cast(f.dataType if _is_hashable(f.dataType) else "string")
            for f in df.schema
        )
    )


def rebalance_for_write(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range partition rows evenly for writing, keeping rare keys together and spreading hot keys across partitions.

    Each task sorts its output, so the partition count is based on the uncompressed row size, which can be many times
    the file size for repeated geometries. Size estimation and range sampling both scan `df`, so it must be materialized.
    """
    bytes_per_task = int(
        df.sparkSession.conf.get(
            BYTES_PER_WRITE_TASK, str(_DEFAULT_BYTES_PER_WRITE_TASK)
        )
    )
    n_bytes = max(
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0, _input_bytes(df)
    )
    n_partitions = max(-(-n_bytes // bytes_per_task), get_parallelism(df.sparkSession))
    return df.repartitionByRange(n_partitions, *keys, row_hash(df))


def _hash_bucket(df: DataFrame, key: str, n_buckets: int = HOT_KEY_BUCKETS) -> Column:
    """Return the hash bucket of `key`. Integers are cast to long, as equal values of different widths hash differently."""
    value = (
        F.col(key).cast("long")
        if isinstance(df.schema[key].dataType, IntegralType)
        else F.col(key)
    )
    return F.pmod(F.hash(value), F.lit(n_buckets))


def find_hot_buckets(
    df: DataFrame,
    key: str,
    salts_per_task: int = 1,
    shares: PartitionSizing | None = None,
) -> list[tuple]:
    """Sample `df` for hot keys and return (bucket, salt count) pairs, sized for each bucket's most frequent key."""
    rows_per_salt = (
        int(df.sparkSession.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
        / salts_per_task
    )
    if shares is not None:
        rows_per_salt = min(rows_per_salt, shares.rows_per_task / _SALTS_PER_PARTITION)
    fraction = min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)
    return (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_lanes"))
        .where(F.col("_lanes") > 1)
        .groupBy(_hash_bucket(df, key))
        .agg(F.max("_lanes"))
        .collect()
    )


def _assign_salt_offsets(
    hot_buckets: list[tuple], shares: PartitionSizing | None
) -> list[tuple]:
    """Add a salt offset to each result of `find_hot_buckets`. With `shares`, the offset is a partition ID.

    Partitions are assigned round-robin, so salts are spread evenly and no partition gets two salts of the same key.
    """
    if shares is None:
        return [(bucket, n_salts, 0) for bucket, n_salts in hot_buckets]
    salt_counts, buckets = zip(
        *sorted(
            (min(n_salts, shares.n_tasks), bucket) for bucket, n_salts in hot_buckets
        )
    )
    return list(
        zip(
            buckets,
            salt_counts,
            (offset % shares.n_tasks for offset in accumulate(salt_counts, initial=0)),
        )
    )


def _join(
    df: DataFrame, other: DataFrame, keys: list[str], how: str, condition: Column | None
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    on = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()] + (
        [] if condition is None else [condition]
    )
    return df.join(other.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    keep_lane: bool = False,
    shares: PartitionSizing | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `df` and replicates rows of `other` only for those keys.

    Sampling only selects the keys to salt, so it cannot affect the result. The salt is the row hash plus the partition
    ID, so it is stable across task retries and also spreads duplicate rows. `how` must not preserve the rows of `other`.

    With `keep_lane`, the salt uses only the row hash and is kept as `_lane`, so grouping by the key, `_lane` and any
    other columns needs no extra shuffle. `shares` fixes the partition count and limits each salt to a fraction of the
    target partition size. Salts are then assigned round-robin, because with hash partitioning the largest partition
    would receive more of them as the partition count grows.
    """
    hot_buckets = find_hot_buckets(df, key, shares=shares)
    if not hot_buckets:
        left, right = (
            repartition_for_grouping(side, shares, key) for side in (df, other)
        )
        joined = _join(left, right.hint("merge"), [key], how, condition).withColumn(
            "_lane", F.lit(0)
        )
    else:
        salts_df = df.sparkSession.createDataFrame(
            _assign_salt_offsets(hot_buckets, shares),
            "_slot int, _lanes int, _first_lane int",
        )
        salt_lookup = F.broadcast(salts_df)
        n_salts = F.coalesce("_lanes", F.lit(1))

        def with_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
            salted = side_df.join(
                salt_lookup, _hash_bucket(side_df, key) == F.col("_slot"), "left"
            ).withColumn("_lane", salt_expr)
            if shares is None:
                return salted.drop(*salt_lookup.columns)
            partition_id = (
                F.coalesce("_first_lane", _hash_bucket(side_df, key, shares.n_tasks))
                + F.col("_lane")
            ) % shares.n_tasks
            return (
                salted.withColumn("_lane", partition_id)
                .drop(*salt_lookup.columns)
                .repartitionById(shares.n_tasks, "_lane")
            )

        salt = (
            row_hash(df)
            if keep_lane
            else F.pmod(row_hash(df), n_salts) + F.spark_partition_id()
        )
        salted_left = with_salt(df, F.pmod(salt, n_salts).cast("int"))
        replicated_right = with_salt(
            other, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        joined = _join(
            salted_left, replicated_right.hint("merge"), [key, "_lane"], how, condition
        )
    return joined if keep_lane else joined.drop("_lane")


def skew_aware_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    other_bytes: int | None = None,
) -> DataFrame:
    """Join on a key that may be skewed in `df`. Broadcast `other` if it is small enough, otherwise use a salted join.

    Estimating the size of `other` costs an extra scan, so pass `other_bytes` if it is already known.
    """
    if other_bytes is None:
        other_bytes = other.agg(F.sum(estimate_row_bytes(other))).first()[0] or 0
    if other_bytes <= broadcast_limit(df.sparkSession):
        return _join(df, F.broadcast(other), [key], how, condition)
    return salted_join(df, other, key, how, condition)


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by `keys`. The columns of `right` are re-aliased to avoid ambiguity if both share lineage."""
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add aggregates over a non-null key, like a window function but without moving each group into one partition."""
    df = materialize(df)
    return skew_aware_join(
        df,
        df.groupBy(key).agg(*(expr.alias(name) for name, expr in aggregates.items())),
        key,
    )
