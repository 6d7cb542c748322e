"""Versioned Parquet tables with atomic multi-table commits.

    ROOT/TABLE/segment=00000007-1f3a9c2e/part-*.parquet    immutable data files
    ROOT/_versions/00000007.json                           manifest listing each table's segments
    ROOT/export/, ROOT/model/                              files for external tools (current version only)
    ROOT/_aside/                                           staged and superseded versions of those files

A job writes new segments and then commits one manifest. Readers use the latest manifest, so they see all of a job's
changes or none, and an interrupted job can safely be rerun. Nothing is ever overwritten or deleted.
Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gazetile import schemas
from gazetile.operators.patches import PATCH, patch_level
from gazetile.operators.skew import rebalance_for_write
from gazetile.session import run_concurrently
from gazetile.sources.filesystem import StoragePath, literal_glob, working_folder

TOMBSTONES = "withdrawn"
_SEGMENT = "segment"
_STAGING = "_aside"
# Parquet skips pages using min/max statistics, so tables with bounding boxes use small pages.
_BBOX_WRITE_OPTIONS = {"parquet.page.row.count.limit": "512"}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that Spark's optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


class TableStore:
    """A snapshot of the tables under a root directory, as of when the store was opened or last written."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.version = self._newest_version()
        manifest = (
            json.loads(self._version_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def _version_file(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_versions/{version:08d}.json")

    def _newest_version(self) -> int:
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._version_file(n).exists(),
        )

    def has(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Return a table's current data directories, oldest first."""
        return [
            f"{self.root}/{name}/{folder}".rstrip("/")
            for folder in self._tables.get(name, {}).get("folders", [])
        ]

    def partition_column(self, name: str) -> str | None:
        return self._tables[name].get("partition_by")

    def unused_paths(self) -> list[str]:
        """List directories left by old versions and interrupted jobs. They can be deleted once no job is using them."""
        unused = []
        for name in {*self._tables, TOMBSTONES, _STAGING}:
            referenced = {
                folder.partition("/")[0]
                for folder in self._tables.get(name, {}).get("folders", [])
            }
            if "" not in referenced:
                children = StoragePath(self.spark, f"{self.root}/{name}").names()
                unused += [
                    f"{self.root}/{name}/{child}"
                    for child in children
                    if child not in referenced
                ]
        return sorted(unused)

    def size(self, name: str) -> int:
        """Return a table's storage size in bytes."""
        return sum(StoragePath(self.spark, path).size() for path in self.paths(name))

    def _scan(self, name: str, schema: StructType, paths: list[str]) -> DataFrame:
        schema = StructType(
            [*schema, *schemas.nullable_struct(**{_SEGMENT: schemas.STRING})]
        )
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*map(literal_glob, paths))

    def withdrawals(self, start_segment: int = 0) -> DataFrame:
        """Return tombstones (key, withdrawn_in). Those copied to a later segment keep their original segment id."""
        schema = schemas.nullable_struct(key=schemas.LONG, withdrawn_in=schemas.STRING)
        tombstones = self._scan(
            TOMBSTONES, schema, self.paths(TOMBSTONES)[start_segment:]
        )
        return tombstones.select(
            "key", F.coalesce("withdrawn_in", _SEGMENT).alias("withdrawn_in")
        )

    def _rows(self, name: str, paths: list[str], key: str | None) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        df = self._scan(name, schema, paths)
        if key is not None and self.paths(TOMBSTONES):
            tombstones = self.withdrawals().toDF("_key", "_withdrawn_in")
            is_deleted = (F.col(key) == F.col("_key")) & (
                F.col(_SEGMENT) < F.col("_withdrawn_in")
            )
            df = df.join(tombstones, is_deleted, "anti")
        if patch_level(schema) is not None:
            df = df.withMetadata(PATCH, schema[PATCH].metadata)
        return df.select(*schema.names)

    def read(
        self,
        name: str,
        key: str | None = None,
        partition: tuple[str, Any] | None = None,
        start_segment: int = 0,
    ) -> DataFrame:
        """Read a table with its stored schema, starting at segment index `start_segment`.

        With `key`, exclude rows whose value in that column was tombstoned after they were written.
        With `partition`, a (column, value) pair, list and read only that partition.
        """
        if not self.has(name):
            raise FileNotFoundError(f"{self.root} has no table {name}.")
        paths = self.paths(name)[start_segment:]
        if partition is not None:
            paths = [f"{path}/{partition[0]}={partition[1]}" for path in paths]
            paths = [path for path in paths if StoragePath(self.spark, path).exists()]
        return self._rows(name, paths, key)

    def read_like(
        self, name: str, template_df: DataFrame, key: str | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `template_df` if the table does not exist."""
        return (
            self.read(name, key)
            if self.has(name)
            else empty_table(self.spark, template_df.schema)
        )

    @contextmanager
    def transaction(self, **notes: Any) -> Iterator[Transaction]:
        """Open a transaction that commits atomically, along with `notes`, if the block exits without an error."""
        changes = Transaction(self, dict(self._tables), {**self.notes, **notes})
        yield changes
        for name, staging_path in changes.drafts.items():
            current_path = StoragePath(self.spark, f"{self.root}/{name}")
            if current_path.exists():
                current_path.move_to(f"{staging_path}-replaced")
            StoragePath(self.spark, staging_path).move_to(f"{self.root}/{name}")
        manifest = json.dumps({"tables": changes.tables, "notes": changes.notes})
        self._version_file(self.version + 1).create_text(manifest)
        self.version, self._tables, self.notes = (
            self.version + 1,
            changes.tables,
            changes.notes,
        )

    def publish(self, **tables: DataFrame) -> TableStore:
        """Replace the given tables in one transaction."""
        with self.transaction() as changes:
            changes.replace_all(**tables)
        return self


class Transaction:
    """Uncommitted changes to a store. Writes run eagerly, and each table may be written only once."""

    def __init__(
        self, store: TableStore, tables: dict[str, dict], notes: dict[str, Any]
    ) -> None:
        self._store = store
        self.spark = store.spark
        self.tables = tables
        self.notes = notes
        self._id = f"{store.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        self._segment = f"{_SEGMENT}={self._id}"
        self.drafts: dict[str, str] = {}

    def _folders(self, name: str) -> list[str]:
        return self.tables.get(name, {}).get("folders", [])

    def _path(self, name: str) -> str:
        return f"{self._store.root}/{name}/{self._segment}"

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, kept: list[str]
    ) -> None:
        if partition_by is None:
            writer = df.write.options(
                **_BBOX_WRITE_OPTIONS if "xmin" in df.columns else {}
            )
            writer.parquet(
                self._path(name),
                partitionBy=None if patch_level(df.schema) is None else PATCH,
            )
        else:
            with working_folder(self.spark, "unsorted") as temp_dir:
                df.write.parquet(temp_dir)
                rebalanced = rebalance_for_write(
                    df.sparkSession.read.schema(df.schema).parquet(temp_dir),
                    partition_by,
                )
                rebalanced.write.partitionBy(partition_by).parquet(self._path(name))
        folders = [*kept, self._segment]
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "partition_by": partition_by,
        }

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        start_segment: int = 0,
    ) -> None:
        """Replace a table, or only its segments from index `start_segment` onward."""
        self._write(name, df, partition_by, kept=self._folders(name)[:start_segment])

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        self._write(name, df, partition_by, kept=self._folders(name))

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def written(self, name: str) -> DataFrame:
        """Read back the rows that this transaction wrote to a table."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self._store._scan(name, schema, [self._path(name)]).select(*schema.names)

    def is_rewritten(self, name: str) -> bool:
        """Return whether a table consists only of the segment written by this transaction."""
        return self._folders(name) == [self._segment]

    def written_bytes(self, name: str) -> int:
        return StoragePath(self.spark, self._path(name)).size()

    def clear(self, name: str, schema: StructType) -> None:
        """Create or truncate a table with the given schema."""
        self.tables[name] = {"schema": schema.jsonValue(), "folders": []}

    def new_folder(self, name: str) -> str:
        """Return a staging path for files of any format. On commit, ROOT/NAME is archived and replaced by them."""
        self.tables[name] = {"schema": None, "folders": [""]}
        self.drafts[name] = f"{self._store.root}/{_STAGING}/{name}-{self._id}"
        return self.drafts[name]

    def withdraw(self, keys: DataFrame) -> None:
        """Tombstone previously committed rows with these keys, so that an update's cost scales with the rows changed."""
        self.append(TOMBSTONES, keys.toDF("key"))

    def forget_withdrawn(self) -> None:
        """Drop all tombstones. Only safe when every table that is read by key has been rewritten."""
        self.tables.pop(TOMBSTONES, None)
