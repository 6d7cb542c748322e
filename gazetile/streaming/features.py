"""Incrementally update a stored gazetteer from a stream of feature files (path, modified_at, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gazetile.operators.features import (
    RETIRED,
    accepted_places,
    accepted_properties,
    is_accepted,
    parse_features,
    rejected_files,
)
from gazetile.operators.repair import repair
from gazetile.operators.tiling import Tiling
from gazetile.session import run_concurrently
from gazetile.sources.filesystem import working_folder
from gazetile.sources.gazetteer import (
    INDEX_SOURCE_TABLES,
    PLACE_KEYS,
    GazetteerStore,
    add_to_gazetteer,
)
from gazetile.sources.store import Transaction
from gazetile.streaming.sink import start_sink


def apply_feature_stream(
    files: DataFrame,
    store: GazetteerStore,
    tiling: Tiling = Tiling(),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert accepted features by id, delete retired ones, and send all other files to `stream_quarantine`.

    For each id, the most recently modified file wins, with ties broken by lowest path. The `decisions` table records
    applied files, so a late arrival cannot override a newer one. Only changed places are repaired, tiled and written.
    """

    def process_batch(batch: DataFrame, changes: Transaction) -> None:
        with working_folder(store.spark, "features") as temp_dir:
            parsed = parse_features(batch)
            parsed.write.parquet(temp_dir)
            features = batch.sparkSession.read.schema(parsed.schema).parquet(temp_dir)
            is_valid_change = is_accepted() | (
                (F.col("verdict") == RETIRED) & F.isnotnull("id")
            )
            candidates = features.where(is_valid_change).select(
                "id", "modified_at", "path"
            )
            previous_decisions = store.read_like("decisions", candidates).join(
                candidates, "id", "semi"
            )
            precedence_window = Window.partitionBy("id").orderBy(
                F.desc("modified_at"), "path", "is_new"
            )
            changes.append(
                "decisions",
                candidates.withColumn("is_new", F.lit(True))
                .union(previous_decisions.withColumn("is_new", F.lit(False)))
                .withColumn("rank", F.row_number().over(precedence_window))
                .where((F.col("rank") == 1) & F.col("is_new"))
                .select(*candidates.columns),
            )
            decisions = changes.written("decisions")
            latest_features = (
                features.where(is_valid_change)
                .join(decisions, decisions.columns, "semi")
                .dropDuplicates(["id"])
            )
            places = repair(accepted_places(latest_features))
            run_concurrently(
                store.spark,
                lambda: changes.withdraw(decisions.select("id")),
                lambda: changes.append(
                    "stream_quarantine",
                    rejected_files(features.where(~is_valid_change)),
                ),
                lambda: add_to_gazetteer(
                    changes, places, accepted_properties(latest_features), tiling
                ),
            )

    table_keys = {
        **PLACE_KEYS,
        **dict.fromkeys(INDEX_SOURCE_TABLES, "id"),
        "decisions": None,
        "stream_quarantine": None,
    }
    return start_sink(files, store, process_batch, interval, appended=table_keys)
