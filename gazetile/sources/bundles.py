"""Readers for bundles (compressed archives of feature files) and the bundle index."""

from __future__ import annotations

import bz2
import hashlib
import io
import re
import tarfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gazetile.operators.skew import (
    skew_aware_join,
    repartition_by_keys,
    repartition_if_small,
)
from gazetile.schemas import BINARY, INPUT_SCHEMAS, LONG, STRING, nullable_struct
from gazetile.session import run_concurrently, materialize
from gazetile.sources.bzip2 import decompress_tar_splits
from gazetile.sources.filesystem import literal_glob, storage_in_task

# Archive file names have the form <prefix><bundle name><suffix>.
ARCHIVE_PREFIX = "wof-"
ARCHIVE_SUFFIX = "-latest-bundle.tar.bz2"

# Bundle types excluded from a boundary release.
EXCLUDED_KINDS = ("address", "building", "venue", "constituency", "intersection")

# Larger archives are decompressed in parallel, with one task per split of this size.
SPLIT_BYTES = 16 << 20

_SKIPPED_FILE = "README.txt"
_BATCH_BYTES = 16 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MEMBER_SCHEMA = nullable_struct(
    file_name=STRING, path=STRING, member_no=LONG, content=BINARY, damage=STRING
)


def read_bundle_index(spark: SparkSession, source: str) -> DataFrame:
    """Read the bundle index as (line_no, line) rows from a text file or a `.parquet` table."""
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS["bundle_index"]).parquet(source)
    lines = spark.read.text(literal_glob(source), wholetext=True).select(
        F.posexplode(F.split("value", "\r?\n"))
    )
    return lines.select(
        (F.col("pos") + 1).cast("long").alias("line_no"), F.col("col").alias("line")
    )


def read_archives(spark: SparkSession, source: str) -> DataFrame:
    """Read archives as (file_name, content) from a `.parquet` table or (file_name, location, length) from a directory.

    Archives in a directory are streamed by the tasks that unpack them, so they have no size limit.
    """
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS["bundle_archives"]).parquet(source)
    reader = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.tar.bz2")
    )
    files = reader.load(literal_glob(source))
    return files.select(F.substring_index("path", "/", -1), "path", "length").toDF(
        "file_name", "location", "length"
    )


def archive_size(archives: DataFrame) -> Column:
    """Return the compressed size in bytes of each archive from `read_archives`."""
    return (
        F.octet_length("content").cast("long")
        if "content" in archives.columns
        else F.col("length")
    )


def archive_name() -> Column:
    """Build the archive file name from the `bundle` column."""
    return F.concat(F.lit(ARCHIVE_PREFIX), "bundle", F.lit(ARCHIVE_SUFFIX))


def extract_bundle_name(col_name: str = "file_name") -> Column:
    """Extract the text between the first archive prefix and the last suffix, or an empty string if there is no match."""
    return F.regexp_extract(
        col_name, f"(?s){re.escape(ARCHIVE_PREFIX)}(.*){re.escape(ARCHIVE_SUFFIX)}", 1
    )


def select_bundles(index: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the bundles to include in a release as (bundle, first_line_no, n_lines, has_archive) rows."""
    return (
        index.select("line_no", extract_bundle_name("line").alias("bundle"))
        .where(
            (F.col("bundle") != "") & ~F.col("bundle").rlike("|".join(EXCLUDED_KINDS))
        )
        .groupBy("bundle")
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("n_lines"))
        .join(
            archives.select("file_name"), archive_name() == F.col("file_name"), "left"
        )
        .select(
            "bundle",
            "first_line_no",
            "n_lines",
            F.col("file_name").isNotNull().alias("has_archive"),
        )
    )


class _StrictTarInfo(tarfile.TarInfo):
    """A `TarInfo` that raises on corrupt headers, which `tarfile` otherwise treats as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as error:
            raise tarfile.ReadError(str(error)) from None


def _open_archive(archive: dict) -> BinaryIO:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    fs, path = storage_in_task(archive["location"])
    return fs.open_input_stream(path, compression=None)


def compute_archive_digests(archives: DataFrame) -> DataFrame:
    """Return (bundle, digest) rows with the SHA-256 digest of each archive."""

    @F.arrow_udf("string")
    def hash_files(locations: pa.Array) -> pa.Array:
        digests = [hashlib.sha256() for _ in locations]
        for digest, location in zip(digests, locations.to_pylist()):
            with _open_archive({"location": location}) as stream:
                while chunk := stream.read(_BATCH_BYTES):
                    digest.update(chunk)
        return pa.array([digest.hexdigest() for digest in digests], pa.string())

    digest = (
        F.sha2("content", 256)
        if "content" in archives.columns
        else hash_files("location")
    )
    return archives.select(
        extract_bundle_name().alias("bundle"), digest.alias("digest")
    )


def _members(
    stream: BinaryIO, start_offset: int = 0, length: int | None = None
) -> Iterator[dict]:
    """Yield tar members from a stream that begins at archive byte `start_offset`. Only regular files have content.

    If `length` is given, a member must end exactly there, and no global PAX header may affect later splits.
    """
    with tarfile.open(
        fileobj=stream,
        mode="r|",
        tarinfo=_StrictTarInfo,
        encoding="utf-8",
        errors="replace",
    ) as tar:
        for member in iter(tar.next, None):
            path = member.name.lstrip("/").partition("/")[2].lstrip("/")
            if path and path.rpartition("/")[2] != _SKIPPED_FILE:
                content = tar.extractfile(member).read() if member.isfile() else None
                yield {
                    "path": path,
                    "member_no": start_offset + member.offset,
                    "content": content,
                }
            # Clear the member cache, which would otherwise keep every header in memory.
            tar.members.clear()
        if length is not None and (
            tar.offset != length or tar.pax_headers.keys() - {"comment"}
        ):
            raise tarfile.ReadError("The archive cannot be cut here.")


def _iter_member_rows(archive: dict) -> Iterator[dict]:
    """Yield one row per member, followed by an error row if the archive is corrupt or truncated."""
    with _open_archive(archive) as compressed, bz2.open(compressed) as stream:
        try:
            for member in _members(stream):
                yield {"file_name": archive["file_name"], **member}
            # Drain the compressed stream to detect a download truncated after the last member.
            while stream.read(_BATCH_BYTES):
                pass
        except (tarfile.TarError, EOFError, OSError) as error:
            # An OSError other than invalid bzip2 data is a storage failure. Re-raise it so Spark retries the task.
            if isinstance(error, OSError) and "Invalid data stream" not in str(error):
                raise
            yield {"file_name": archive["file_name"], "damage": str(error)}


def _iter_archive_rows(archives: Iterator[dict]) -> Iterator[dict]:
    return (row for archive in archives for row in _iter_member_rows(archive))


class _ChunkReader:
    """A file-like reader over an iterator of byte chunks."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self._pieces, self._current = pieces, io.BytesIO()

    def read(self, size: int) -> bytes:
        while (
            not (data := self._current.read(size))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(chunk)
        return data


def _iter_split_rows(pieces: Iterator[dict]) -> Iterator[dict]:
    for (file_name, start_offset, length), chunks in groupby(
        pieces, itemgetter("file_name", "first", "length")
    ):
        try:
            for member in _members(
                _ChunkReader(chunk["data"] for chunk in chunks), start_offset, length
            ):
                yield {"file_name": file_name, **member}
        except tarfile.TarError as error:
            yield {"file_name": file_name, "damage": str(error)}


def _to_record_batches(
    member_rows: Callable[[Iterator[dict]], Iterator[dict]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_MEMBER_SCHEMA)
    rows = []
    n_bytes = 0
    for row in member_rows(
        input_row for batch in batches for input_row in batch.to_pylist()
    ):
        rows.append(row)
        n_bytes += tarfile.BLOCKSIZE + len(row.get("content") or b"")
        if n_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _materialize_members(
    df: DataFrame, member_rows: Callable[[Iterator[dict]], Iterator[dict]], path: str
) -> DataFrame:
    df.mapInArrow(
        partial(_to_record_batches, member_rows), _MEMBER_SCHEMA
    ).write.parquet(path)
    return df.sparkSession.read.schema(_MEMBER_SCHEMA).parquet(path)


def _unpack_large_archives(
    archives: DataFrame, split_bytes: int, path: str
) -> DataFrame | None:
    """Extract member rows from parallel splits, falling back to a sequential read for archives that fail to split."""
    size = archive_size(archives)
    if not (n_tasks := archives.agg(F.sum(F.ceil(size / split_bytes))).first()[0]):
        return None
    chunks, unsplittable = decompress_tar_splits(
        archives, size, split_bytes, n_tasks, f"{path}/blocks"
    )
    sorted_chunks = chunks.repartition(
        n_tasks, "file_name", "first"
    ).sortWithinPartitions("file_name", "first", "offset")
    members = _materialize_members(sorted_chunks, _iter_split_rows, f"{path}/split")
    unsplittable = materialize(
        unsplittable.union(
            members.where(F.isnotnull("damage")).select("file_name")
        ).distinct()
    )
    fallback_archives = repartition_if_small(
        skew_aware_join(archives, unsplittable, "file_name", "semi")
    )
    fallback_members = _materialize_members(
        fallback_archives, _iter_archive_rows, f"{path}/irregular"
    )
    return skew_aware_join(members, unsplittable, "file_name", "anti").union(
        fallback_members
    )


def unpack(
    archives: DataFrame, staging_path: str, split_bytes: int = SPLIT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return regular files (path, file_name, size_bytes, content) and corrupt archives (file_name, damage).

    Files from corrupt archives are dropped. The top-level directory is stripped from each path, and duplicate paths
    within an archive resolve to the last member. Tasks stream members to `staging_path`, and downstream work is
    partitioned by file. Archives larger than `split_bytes` are split across tasks, with identical results.
    """
    is_large = archive_size(archives) > split_bytes
    members, large_archive_members = run_concurrently(
        archives.sparkSession,
        lambda: _materialize_members(
            repartition_if_small(archives.where(~is_large)),
            _iter_archive_rows,
            f"{staging_path}/whole",
        ),
        lambda: _unpack_large_archives(
            archives.where(is_large), split_bytes, staging_path
        ),
    )
    if large_archive_members is not None:
        members = members.union(large_archive_members)
    corrupt_archives = members.where(F.col("damage").isNotNull()).select(
        "file_name", "damage"
    )
    latest_first = Window.partitionBy("file_name", "path").orderBy(F.desc("member_no"))
    files = (
        repartition_by_keys(
            skew_aware_join(
                members, corrupt_archives.select("file_name"), "file_name", "anti"
            ),
            "file_name",
            "path",
        )
        .withColumn("rank", F.row_number().over(latest_first))
        .where((F.col("rank") == 1) & F.col("content").isNotNull())
        .withColumn("size_bytes", F.octet_length("content").cast("long"))
        .select("path", "file_name", "size_bytes", F.col("content").cast("string"))
    )
    return files, corrupt_archives
