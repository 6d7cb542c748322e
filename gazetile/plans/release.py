"""Build a merged gazetteer and its export from downloaded bundles.

    OUTPUT/DATE/bundles/      the selection, plus per-bundle places, properties, tiles, index entries and quarantine
    OUTPUT/DATE/gazetteer/    the merged gazetteer and its export

Bundles are built in batches ("waves" in the API). Each batch runs one set of Spark jobs over the files of all its
bundles, which balances cluster load regardless of bundle size. It is committed in one transaction and skipped on restart.
Every batch has a fixed overhead and scans all archives, so for long listings the batch size grows as the build progresses.
A release can also be built incrementally from the previous one, processing only bundles with new or changed archives.
The merge only selects among existing rows, so the geometry of reused bundles is never reprocessed.

Rows are clustered by bundle, but small bundles share files, so the file count scales with data size rather than with
the number of bundles. Use `Release.load_bundle` to read a single bundle.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetile.operators.features import (
    accepted_places,
    is_accepted,
    mark_duplicates,
    parse_features,
    rejected_files,
)
from gazetile.operators.repair import repair
from gazetile.operators.simplify import (
    FILE_TOLERANCE,
    LARGE_FILE_BYTES,
    simplify_large_features,
)
from gazetile.operators.skew import skew_aware_join, repartition_by_keys
from gazetile.operators.tiling import Tiling
from gazetile.session import run_concurrently, materialize, materialize_with_metrics
from gazetile.sources.bundles import (
    compute_archive_digests,
    archive_name,
    archive_size,
    extract_bundle_name,
    select_bundles,
    unpack,
)
from gazetile.sources.filesystem import working_folder
from gazetile.sources.gazetteer import (
    PLACE_KEYS,
    Gazetteer,
    GazetteerStore,
    to_stored_places,
    build_index_entries,
    replace_gazetteer,
)
from gazetile.sources.jsonl import write_jsonl
from gazetile.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

# Outputs at or below these sizes are considered incomplete and are not published.
MIN_GAZETTEER_BYTES = 2 << 30
MIN_EXPORT_BYTES = 800 << 20

# Initial and maximum number of bundles per batch. The maximum keeps the bundle names small enough to broadcast.
FIRST_BATCH_BUNDLES = 1_000
MAX_BATCH_BUNDLES = 100_000

_INDEX_TABLES = ("cells", "outlines")


@dataclass(frozen=True)
class ReleaseSettings:
    tiling: Tiling = Tiling(max_points=100, last_level=30)
    tolerance: float = FILE_TOLERANCE
    large_file_bytes: int = LARGE_FILE_BYTES
    # Maximum bundles per batch. If None, the limit grows with the number of finished bundles.
    bundles_per_wave: int | None = None
    # Maximum total archive size per batch. An archive over this limit is processed in its own batch.
    bytes_per_wave: int = 256 << 30
    # Minimum number of batches, even for small releases, so that an interruption does not lose all progress.
    min_waves: int = 3

    def recipe(self) -> list:
        """Return the settings that affect a bundle's output rows."""
        return [
            self.tiling.max_points,
            self.tiling.last_level,
            self.tolerance,
            self.large_file_bytes,
        ]

    def wave_size(self, n_bundles: int, n_finished: int) -> int:
        """Return the maximum number of bundles in the next batch."""
        adaptive_size = min(max(n_finished, FIRST_BATCH_BUNDLES), MAX_BATCH_BUNDLES)
        return min(
            adaptive_size if self.bundles_per_wave is None else self.bundles_per_wave,
            -(-n_bundles // self.min_waves),
        )


def _safe_folder_name(name: str) -> Column:
    """Sanitize the values of column `name` into folder names that are valid on any file system."""
    sanitized = F.substring(F.regexp_replace(name, "[^A-Za-z0-9-]", "_"), 1, 80)
    return F.concat_ws(".", sanitized, F.hex(F.crc32(name)))


def _append_by_bundle(changes: Transaction, name: str, rows: DataFrame) -> None:
    """Append rows clustered by bundle. Tables already partitioned by bundle keep that layout."""
    if changes.tables.get(name, {}).get("partition_by"):
        changes.append(
            name, rows.withColumn("folder", _safe_folder_name("bundle")), "folder"
        )
    else:
        changes.append(
            name, rows.hint("rebalance", "bundle").sortWithinPartitions("bundle")
        )


def _stage_archives(batch: DataFrame, archives: DataFrame, path: str) -> DataFrame:
    """Select the batch's archives in a single scan and stage them at `path` for downstream steps."""
    archive_names = F.broadcast(batch.select(archive_name().alias("file_name")))
    repartition_by_keys(
        archives.join(archive_names, "file_name", "semi"), "file_name"
    ).write.parquet(path)
    return archives.sparkSession.read.schema(archives.schema).parquet(path)


def get_or_create_selection(
    index: DataFrame, archives: DataFrame, store: TableStore
) -> DataFrame:
    """Return the `selection` table, creating it from the bundle listing if it does not exist."""
    if not store.has("selection"):
        store.publish(selection=select_bundles(index, archives))
    return store.read("selection")


def unpack_bundles(archives: DataFrame, output: TableStore) -> TableStore:
    """Unpack archives into the `files` table, partitioned by bundle, and record unreadable archives in `damaged`."""
    with working_folder(
        output.spark, "unpacked"
    ) as staging_dir, output.transaction() as changes:
        files, damaged = unpack(archives, staging_dir)
        run_concurrently(
            output.spark,
            lambda: changes.replace(
                "files",
                files.withColumn("folder", _safe_folder_name("file_name")),
                "folder",
            ),
            lambda: changes.replace("damaged", damaged),
        )
    return output


class Release:
    """A dated release. Steps already completed by a previous run with the same output and date are skipped."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        date: datetime.date | None = None,
        settings: ReleaseSettings = ReleaseSettings(),
    ) -> None:
        self.spark, self.settings = spark, settings
        self.date = date or datetime.datetime.now(datetime.UTC).date()
        self.bundles = TableStore(spark, f"{output}/{self.date}/bundles")
        self.gazetteer = GazetteerStore(spark, f"{output}/{self.date}/gazetteer")
        self._version_at_start = self.bundles.version

    def run(
        self,
        index: DataFrame,
        archives: DataFrame,
        publish_to: str | None = None,
        last: str | None = None,
    ) -> Release:
        """Build pending bundles, merge and export them, then publish if `publish_to` is set.

        `last` is the dated folder of a previous release to reuse unchanged bundles from. It is never modified.
        """
        if last is not None:
            self.reuse(
                index, archives, TableStore(self.spark, f"{last.rstrip('/')}/bundles")
            )
        while self.build_wave(index, archives):
            pass
        self.merge()
        if publish_to is not None:
            self.publish(publish_to)
        return self

    def reuse(
        self, index: DataFrame, archives: DataFrame, previous_store: TableStore
    ) -> None:
        """Copy finished bundles with unchanged archive digests from a previous release, without unpacking them.

        This is a no-op if that release used different settings or if this release already has finished bundles.
        """
        previously_finished = previous_store.read("finished")
        is_compatible = previous_store.notes.get(
            "recipe"
        ) == self.settings.recipe() and all(map(previous_store.has, _INDEX_TABLES))
        if self.bundles.has("finished") or not is_compatible:
            return
        selection = get_or_create_selection(index, archives, self.bundles)
        unchanged = materialize(
            compute_archive_digests(
                archives.join(selection, F.col("file_name") == archive_name(), "semi")
            )
            .join(previously_finished.drop("first_line_no"), ["bundle", "digest"])
            .join(selection, "bundle")
            .withColumn("version", F.lit(0))
            .select(*previously_finished.columns)
        )
        with self.bundles.transaction(recipe=self.settings.recipe()) as changes:

            def copy_unchanged_rows(name: str) -> None:
                rows = skew_aware_join(
                    previous_store.read(name),
                    unchanged.select("bundle"),
                    "bundle",
                    "semi",
                )
                append = (
                    partial(_append_by_bundle, changes)
                    if name in PLACE_KEYS
                    else changes.append
                )
                append(name, rows.drop("folder"))

            table_names = *PLACE_KEYS, *_INDEX_TABLES, "claims", "quarantine"
            run_concurrently(
                self.spark,
                *(partial(copy_unchanged_rows, name) for name in table_names),
            )
            changes.append("finished", unchanged)

    def build_wave(self, index: DataFrame, archives: DataFrame) -> bool:
        """Build the next batch of bundles in listing order. Return True if any bundles remain."""
        if self.bundles.notes.get("complete"):
            return False
        pending = get_or_create_selection(index, archives, self.bundles)
        n_selected = pending.count()
        if self.bundles.has("finished"):
            pending = pending.join(self.bundles.read("finished"), "bundle", "anti")
        sizes = archives.select("file_name", archive_size(archives).alias("n_bytes"))
        pending = (
            pending.join(sizes, F.col("file_name") == archive_name(), "left")
            .drop("file_name")
            .fillna(0)
        )
        batch, pending_metrics = materialize_with_metrics(
            pending, n_bundles=F.count("*"), n_bytes=F.sum("n_bytes")
        )
        batch_size = self.settings.wave_size(
            n_selected, n_selected - pending_metrics["n_bundles"]
        )
        is_last = (
            pending_metrics["n_bundles"] <= batch_size
            and (pending_metrics["n_bytes"] or 0) <= self.settings.bytes_per_wave
        )
        if not is_last:
            window = Window.orderBy("first_line_no")
            fits_in_batch = (
                F.sum("n_bytes").over(window) <= self.settings.bytes_per_wave
            ) | (F.row_number().over(window) == 1)
            batch = (
                batch.orderBy("first_line_no")
                .limit(batch_size)
                .withColumn("fits", fits_in_batch)
                .where(F.col("fits"))
            )
            batch, batch_metrics = materialize_with_metrics(
                batch, n_bundles=F.count("*")
            )
            is_last = batch_metrics["n_bundles"] == pending_metrics["n_bundles"]
        with working_folder(self.spark, "unpacked") as staging_dir:
            self._build(
                batch,
                _stage_archives(batch, archives, f"{staging_dir}/archives"),
                staging_dir,
                is_last,
            )
        return not is_last

    def _build(
        self, batch: DataFrame, archives: DataFrame, staging_dir: str, is_last: bool
    ) -> None:
        files, damaged = unpack(archives, f"{staging_dir}/members")
        parsed = parse_features(
            files.select("path", extract_bundle_name().alias("bundle"), "content"),
            drop_zero_area=True,
        )
        simplified = simplify_large_features(
            parsed, self.settings.tolerance, self.settings.large_file_bytes
        )
        simplified.write.parquet(f"{staging_dir}/features")
        simplified = self.spark.read.schema(simplified.schema).parquet(
            f"{staging_dir}/features"
        )
        features = mark_duplicates(simplified, within=("bundle",))
        accepted = features.where(is_accepted())
        finished = (
            batch.join(
                damaged.select(extract_bundle_name().alias("bundle"), "damage"),
                "bundle",
                "left",
            )
            .join(compute_archive_digests(archives), "bundle", "left")
            .join(
                accepted.groupBy("bundle").agg(F.count("*").alias("n_places")),
                "bundle",
                "left",
            )
            .select(
                "bundle",
                "first_line_no",
                "digest",
                F.when(F.col("has_archive"), F.col("damage"))
                .otherwise("missing")
                .alias("problem"),
                F.zeroifnull("n_places").alias("n_places"),
                F.lit(self.bundles.version + 1).alias("version"),
            )
        )
        with self.bundles.transaction(
            complete=is_last, recipe=self.settings.recipe()
        ) as changes:
            append_by_bundle = partial(_append_by_bundle, changes)

            def append_geometry_tables() -> None:
                repaired = to_stored_places(repair(accepted_places(features)))
                repaired.write.parquet(f"{staging_dir}/places")
                places = self.spark.read.schema(repaired.schema).parquet(
                    f"{staging_dir}/places"
                )
                tables = {
                    "places": places,
                    "tiles": self.settings.tiling(places, "bundle"),
                }
                run_concurrently(
                    self.spark,
                    *(partial(append_by_bundle, *table) for table in tables.items()),
                    *(
                        partial(changes.append, *table)
                        for table in build_index_entries(places, "bundle").items()
                    ),
                )

            properties = accepted.select(
                F.col("id").alias("place_id"), "blob", "bundle"
            )
            run_concurrently(
                self.spark,
                append_geometry_tables,
                lambda: append_by_bundle("properties", properties),
                lambda: changes.append(
                    "claims", accepted.select("id", "bundle", "large")
                ),
                lambda: changes.append("quarantine", rejected_files(features)),
                lambda: changes.append("finished", finished),
            )

    def load_bundle(self, bundle: str) -> Gazetteer:
        """Load the pre-merge places, properties and tiles of a finished bundle."""
        tables = (
            self.bundles.read(name).where(F.col("bundle") == bundle).drop("folder")
            for name in PLACE_KEYS
        )
        return Gazetteer(*tables)

    def merge(self) -> None:
        """Merge the bundles and export the result, deduplicating each ID in favor of the bundle listed first.

        The `origins` table records each place's source bundle and whether its file was large. The `problems` table
        lists missing and damaged archives.
        """
        if not self.bundles.notes.get("complete"):
            raise RuntimeError(
                "A release can be merged only when all of its bundles are finished."
            )
        if self.gazetteer.has("export"):
            return
        finished = self.bundles.read("finished")
        claims = skew_aware_join(
            self.bundles.read("claims"),
            finished.select("bundle", "first_line_no"),
            "bundle",
        )
        origins = materialize(
            claims.groupBy("id")
            .agg(F.min(F.struct("first_line_no", "bundle", "large")).alias("first"))
            .select("id", "first.bundle", "first.large")
        )

        def read_deduplicated(name: str) -> DataFrame:
            join_key = PLACE_KEYS.get(name, "id")
            return self.bundles.read(name).join(
                origins.withColumnRenamed("id", join_key), [join_key, "bundle"], "semi"
            )

        index_tables = {
            name: read_deduplicated(name).drop("bundle") for name in _INDEX_TABLES
        }
        problems = finished.where(F.col("problem").isNotNull()).select(
            "bundle", "problem"
        )
        with self.gazetteer.transaction(indexed=True) as changes:
            replace_gazetteer(
                changes,
                *map(read_deduplicated, PLACE_KEYS),
                **index_tables,
                origins=origins,
                problems=problems,
            )
            write_jsonl(changes.written("places"), changes.new_folder("export"))

    def publish(
        self,
        folder: str,
        min_gazetteer_bytes: int = MIN_GAZETTEER_BYTES,
        min_export_bytes: int = MIN_EXPORT_BYTES,
    ) -> list[str]:
        """Copy the gazetteer and export to `folder`, each only if it exceeds its minimum size. Return the published names."""
        sizes = {
            "gazetteer": sum(map(self.gazetteer.size, PLACE_KEYS)),
            "export": self.gazetteer.size("export"),
        }
        min_sizes = {"gazetteer": min_gazetteer_bytes, "export": min_export_bytes}
        publishable = [name for name in sizes if sizes[name] > min_sizes[name]]
        for name in sizes.keys() - publishable:
            log.warning(
                "Not publishing the %s: it has only %d bytes.", name, sizes[name]
            )
        if publishable:
            target = GazetteerStore(self.spark, folder)
            merged = self.gazetteer.load()
            with target.transaction(release=str(self.date), indexed=True) as changes:
                if "gazetteer" in publishable:
                    replace_gazetteer(
                        changes,
                        *merged,
                        **{
                            name: self.gazetteer.read(name, "id")
                            for name in _INDEX_TABLES
                        },
                    )
                if "export" in publishable:
                    write_jsonl(merged.places, changes.new_folder("export"))
        return publishable

    def report(self) -> DataFrame:
        """Report each bundle's problem (if any), place counts before and after the merge, and whether this run reused it.

        The `outcome` column summarizes the status as missing, damaged, reused or built.
        """
        merged_counts = (
            self.gazetteer.places()
            .groupBy("bundle")
            .agg(F.count("*").alias("n_merged"))
        )
        is_reused = F.col("version") <= self._version_at_start
        outcome = (
            F.when(F.isnull("digest"), "missing")
            .when(F.isnotnull("problem"), "damaged")
            .when(is_reused, "reused")
            .otherwise("built")
        )
        return (
            self.bundles.read("finished")
            .join(merged_counts, "bundle", "left")
            .withColumns(
                {
                    "n_merged": F.zeroifnull("n_merged"),
                    "reused": is_reused,
                    "outcome": outcome,
                }
            )
            .select("bundle", "problem", "n_places", "n_merged", "reused", "outcome")
        )
