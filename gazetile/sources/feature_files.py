"""Reader for directory trees of GeoJSON files, with one Feature per file.

Spark's file sources skip empty files and names starting with a dot or an underscore. An import must account for every
file, so tasks list directories and read files directly.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gazetile.operators.features import FEATURE_SUFFIX
from gazetile.schemas import (
    BINARY,
    BOOLEAN,
    INPUT_SCHEMAS,
    LONG,
    STRING,
    TIMESTAMP,
    nullable_struct,
)
from gazetile.session import materialize_with_metrics, new_scratch_path, get_parallelism
from gazetile.sources.filesystem import StoragePath, storage_in_task
from gazetile.sources.store import TableStore

_LISTING_SCHEMA = nullable_struct(
    path=STRING, modified_at=TIMESTAMP, size=LONG, is_folder=BOOLEAN
)
_FILE_CONTENT_SCHEMA = nullable_struct(
    path=STRING, modified_at=TIMESTAMP, content=BINARY
)

# Number of subdirectories a task may traverse: a base budget plus an allowance per input directory.
_FOLDERS_PER_TASK = 1024
_FOLDERS_PER_INPUT_FOLDER = 8
_PAGE_NAMES = 10_000
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20
# Estimated cost of opening a file, expressed as the bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10


def _list_children(fs: FileSystem, directory: str) -> Iterator[FileInfo]:
    """Yield a directory's entries. Local listings are paginated; Arrow only returns full listings for other file systems."""
    if not isinstance(fs, LocalFileSystem):
        yield from fs.get_file_info(FileSelector(directory))
        return
    with os.scandir(directory) as entries:
        for page in batched(entries, _PAGE_NAMES):
            yield from fs.get_file_info([entry.path for entry in page])


def _walk(root: str, directories: Iterator[str]) -> Iterator[dict]:
    """Recursively yield feature files. Subdirectories beyond the task's limits are yielded for the next listing pass."""
    (fs, base_path), pending = storage_in_task(root), deque()
    dir_budget = _FOLDERS_PER_TASK
    for input_dir in directories:
        pending.append(input_dir)
        dir_budget += _FOLDERS_PER_INPUT_FOLDER
        while pending:
            directory = pending.popleft()
            for entry in _list_children(fs, f"{base_path}/{directory}"):
                path = directory + entry.base_name
                if entry.is_file and path.endswith(FEATURE_SUFFIX):
                    yield {
                        "path": path,
                        "modified_at": entry.mtime,
                        "size": entry.size,
                        "is_folder": False,
                    }
                elif (
                    entry.type == FileType.Directory
                    and dir_budget
                    and len(pending) < _PAGE_NAMES
                ):
                    pending.append(f"{path}/")
                    dir_budget -= 1
                elif entry.type == FileType.Directory:
                    yield {"path": f"{path}/", "is_folder": True}


def _list_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    directories = (path for batch in batches for path in batch["path"].to_pylist())
    for page in batched(_walk(root, directories), _PAGE_NAMES):
        yield pa.RecordBatch.from_pylist(page, to_arrow_schema(_LISTING_SCHEMA))


def _list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List all feature files under `root`, starting in one task and distributing remaining directories across the cluster."""
    directories = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    file_listings = []
    while True:
        listing = directories.mapInArrow(partial(_list_folders, root), _LISTING_SCHEMA)
        listing, metrics = materialize_with_metrics(
            listing, n_folders=F.count_if("is_folder")
        )
        file_listings.append(listing.where(~F.col("is_folder")))
        if not metrics["n_folders"]:
            return reduce(DataFrame.union, file_listings)
        directories = (
            listing.where(F.col("is_folder"))
            .select("path")
            .repartition(get_parallelism(spark), "path")
        )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = storage_in_task(root)
    schema = to_arrow_schema(_FILE_CONTENT_SCHEMA)
    rows = []
    n_bytes = 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        with fs.open_input_stream(
            f"{base_path}/{file['path']}", compression=None
        ) as stream:
            rows.append({**file, "content": stream.read()})
        n_bytes += len(rows[-1]["content"]) + 1024
        if n_bytes > _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_feature_files(
    spark: SparkSession, source: str, staging_path: str | None = None
) -> DataFrame:
    """Return one (path, modified_at, content) row per feature file, regardless of its name or size.

    `source` is a directory, searched recursively, or a single file, and paths are relative to it. Files are staged in a
    table at `staging_path` or in scratch storage, so each is opened only once however often the result is read. `source`
    may also be a `.parquet` table with these columns, or the output of a job that wrote a `files` table.
    """
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(source)
    if (store := TableStore(spark, source)).has("files"):
        return store.read("files")

    location = StoragePath(spark, source)
    if not location.exists():
        raise FileNotFoundError(f"{source} does not exist.")
    if location.is_file():
        root, _, file_name = str(location).rpartition("/")
        listing = spark.createDataFrame(
            [(file_name, location.modified_at(), location.size(), False)],
            _LISTING_SCHEMA,
        )
    else:
        root = str(location).rstrip("/")
        listing = _list_tree(spark, root)

    n_bytes = listing.agg(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    files = (
        listing.select("path", "modified_at")
        .repartition(max(get_parallelism(spark), n_bytes // _BYTES_PER_TASK), "path")
        .mapInArrow(partial(_read_files, root), _FILE_CONTENT_SCHEMA)
        .withColumn("content", F.col("content").cast("string"))
    )
    table_path = staging_path or new_scratch_path(spark, "delivery")
    files.write.parquet(table_path)
    return spark.read.schema(files.schema).parquet(table_path)
