"""Applies micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gazetile.plans.maintenance import fold_segments
from gazetile.sources.filesystem import working_folder
from gazetile.sources.store import TableStore, Transaction

_LAST_BATCH = "last_batch"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_sink(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
    output_mode: str = "append",
    appended: Mapping[str, str | None] | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch in a single transaction.

    Writes are idempotent: the batch id is committed with the tables, so a batch replayed on restart is not reapplied.
    `interval` is the trigger interval, such as "1 minute". If None, the query processes all available data and stops.
    `appended` maps each table that gains a segment per batch to its lookup key, so that its segments are compacted
    as they accumulate. State is stored off-heap in RocksDB unless the session already configures a provider.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(store.spark, "batch") as staging_dir:
            # Materialize each batch exactly once, even on replay, because evaluating it advances the state store.
            batch_df.write.parquet(staging_dir)
            if batch_id > store.notes.get(_LAST_BATCH, -1):
                with store.transaction(**{_LAST_BATCH: batch_id}) as transaction:
                    apply_batch(
                        store.spark.read.schema(batch_df.schema).parquet(staging_dir),
                        transaction,
                    )
        fold_segments(store, appended or {})

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    writer = writer.option("checkpointLocation", f"{store.root}/_stream")
    conf = stream_df.sparkSession.conf
    if conf.get(_STATE_PROVIDER_KEY, None) is not None:
        return writer.start()
    # The query copies the session config on start, so the provider can be unset afterwards.
    conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_PROVIDER_KEY)


def update_running_totals(
    store: TableStore,
    transaction: Transaction,
    table: str,
    counts_df: DataFrame,
    keys: Sequence[str],
) -> None:
    """Add a batch's counts to the running totals in `table`."""
    sum_exprs = (
        F.sum(column).alias(column)
        for column in counts_df.columns
        if column not in keys
    )
    transaction.replace(
        table,
        store.read_like(table, counts_df)
        .unionByName(counts_df)
        .groupBy(*keys)
        .agg(*sum_exprs),
    )
