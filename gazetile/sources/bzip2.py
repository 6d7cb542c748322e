"""Parallel decompression of large `.tar.bz2` archives into splits aligned to tar member boundaries.

bzip2 blocks are independent, and each starts with the same 48-bit magic number. A task can therefore locate the blocks
in its byte range and pass each to the standard decompressor as a standalone stream. It also reports its decompressed
size, its partial CRC and the first candidate member boundary. These summary rows, one per range, determine the offset
of every block in the decompressed archive.

Any anomaly, such as corruption or a magic number occurring inside a block, only flags the archive as `irregular`. The
caller falls back to reading it sequentially, so whether an archive is reported as corrupt never depends on the splits.
"""

from __future__ import annotations

import bz2
import re
import tarfile
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gazetile.operators.skew import skew_aware_join
from gazetile.schemas import BINARY, LONG, STRING, nullable_struct
from gazetile.session import materialize
from gazetile.sources.filesystem import storage_in_task

# bzip2 markers for the start of a block and the end of a stream. Each is followed by a 32-bit CRC.
_BLOCK_MAGIC = 0x314159265359
_END_OF_STREAM_MAGIC = 0x177245385090
_MARK_BITS, _CRC_BITS = 48, 32
_CRC_MASK = (1 << _CRC_BITS) - 1
# Larger than the maximum size of a compressed block.
_LOOKAHEAD_BYTES = 4 << 20
_JOIN_WINDOW_BYTES = 16 << 20

# One row per block with its `data` and `offset` in the range, then a summary row with no data and the total size as offset.
_DECOMPRESSED_SCHEMA = nullable_struct(
    file_name=STRING,
    start=LONG,
    offset=LONG,
    data=BINARY,
    n_marks=LONG,
    crc=LONG,
    cut=LONG,
)


def _read_bits(data: bytes, bit_offset: int, n_bits: int) -> int:
    start = bit_offset // 8
    end = -(-(bit_offset + n_bits) // 8)
    return (
        int.from_bytes(data[start:end].ljust(end - start, b"\0"))
        >> 8 * end - bit_offset - n_bits
        & (1 << n_bits) - 1
    )


def _find_magic_offsets(data: bytes) -> list[int]:
    """Return the bit offsets of all markers, searching for the five full bytes a marker covers at any bit alignment."""
    offsets = []
    for magic, shift in product((_BLOCK_MAGIC, _END_OF_STREAM_MAGIC), range(8)):
        pattern = re.escape((magic << 8 - shift).to_bytes(7)[1:6])
        candidates = (
            8 * (match.start() - 1) + shift for match in re.finditer(pattern, data)
        )
        offsets += [
            start
            for start in candidates
            if start >= 0 and _read_bits(data, start, _MARK_BITS) == magic
        ]
    return sorted(offsets)


def _rotate_crc(crc: int, right_bits: int) -> int:
    return (crc << _CRC_BITS | crc) >> right_bits % _CRC_BITS & _CRC_MASK


def _decompress_blocks(
    data: bytes, range_bytes: int, is_first: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield (crc, content) for each marker in the first `range_bytes` bytes. End-of-stream markers have empty content.

    A stream's CRC is rotated left by one bit before each block's CRC is XORed in. Rotating the n-th yielded CRC right
    by n bits therefore makes all CRCs of a valid archive XOR to zero.
    """
    magic_offsets = _find_magic_offsets(data)

    def validate_stream_header(offset: int) -> None:
        if (
            not re.fullmatch(rb"BZh[1-9]", data[offset : offset + 4])
            or 8 * (offset + 4) not in magic_offsets
        ):
            raise ValueError("No stream starts here.")

    if is_first:
        validate_stream_header(0)
    for start, stop in pairwise([*magic_offsets, None]):
        if start >= 8 * range_bytes:
            break
        crc = _read_bits(data, start + _MARK_BITS, _CRC_BITS)
        if _read_bits(data, start, _MARK_BITS) == _END_OF_STREAM_MAGIC:
            if (stream_end := -(-(start + _MARK_BITS + _CRC_BITS) // 8)) != len(data):
                validate_stream_header(stream_end)
            yield _rotate_crc(crc, -1), b""
        elif stop is None:
            raise ValueError("The last block has no end.")
        else:
            n_bits = stop - start + _MARK_BITS + _CRC_BITS
            stream = (
                _read_bits(data, start, stop - start) << _MARK_BITS
                | _END_OF_STREAM_MAGIC
            ) << _CRC_BITS | crc
            yield crc, bz2.decompress(
                b"BZh9" + (stream << -n_bits % 8).to_bytes(-(-n_bits // 8))
            )


def _guess_member_end(content: bytes) -> int | None:
    """Guess the end offset of the first file with a header in this block. The header may belong to a nested archive."""
    for match in re.finditer(b"ustar", content):
        offset = match.start() - 257
        with suppress(tarfile.HeaderError):
            header = tarfile.TarInfo.frombuf(
                content[max(offset, 0) : offset + tarfile.BLOCKSIZE], "utf-8", "replace"
            )
            if header.isfile() and 0 <= header.size < 1 << 60:
                return offset + tarfile.BLOCKSIZE * (
                    1 - -header.size // tarfile.BLOCKSIZE
                )
    return None


def _iter_range_rows(byte_range: dict, split_bytes: int) -> Iterator[dict]:
    data = byte_range.get("content")
    offset = 0
    n_markers = 0
    combined_crc = 0
    split_offset = None
    if data is None:
        fs, path = storage_in_task(byte_range["location"])
        with fs.open_input_file(path) as file:
            data = file.read_at(split_bytes + _LOOKAHEAD_BYTES, byte_range["start"])
    try:
        for crc, content in _decompress_blocks(
            data, split_bytes, is_first=byte_range["start"] == 0
        ):
            if (
                split_offset is None
                and (member_end := _guess_member_end(content)) is not None
            ):
                split_offset = offset + member_end
            if content:
                yield {"offset": offset, "data": content}
            offset, n_markers, combined_crc = (
                offset + len(content),
                n_markers + 1,
                combined_crc ^ _rotate_crc(crc, n_markers),
            )
    except (ValueError, OSError):
        combined_crc = None
    yield {
        "offset": offset,
        "n_marks": n_markers,
        "crc": combined_crc,
        "cut": split_offset if byte_range["start"] else 0,
    }


def _decompress_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_DECOMPRESSED_SCHEMA)
    for byte_range in (
        byte_range for batch in batches for byte_range in batch.to_pylist()
    ):
        range_key = {"file_name": byte_range["file_name"], "start": byte_range["start"]}
        yield from (
            pa.RecordBatch.from_pylist([range_key | row], schema)
            for row in _iter_range_rows(byte_range, split_bytes)
        )


def _explode_byte_windows(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each row into one row per fixed-size byte window it overlaps, adding `window` as a range join key."""
    first, last = (
        F.call_function("div", offset, F.lit(_JOIN_WINDOW_BYTES))
        for offset in (F.col(start_col), F.col(end_col) - 1)
    )
    exploded = df.withColumn("number", F.explode(F.sequence(first, last)))
    return exploded.withColumn("window", F.struct("file_name", "number")).drop(
        "file_name", "number"
    )


def decompress_tar_splits(
    archives: DataFrame,
    compressed_size: Column,
    split_bytes: int,
    n_tasks: int,
    staging_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Decompress archives in parallel and return their chunks and the file names of archives that cannot be split.

    Chunks are (file_name, first, length, offset, data) rows. Each split starts at byte `first`, a candidate member
    boundary, and `length` is null for the last split. The boundaries are correct if every split ends on a complete member.
    """
    start = F.col("start")
    ranges = archives.withColumn(
        "start",
        F.explode(
            F.sequence(F.lit(0), compressed_size.cast("long") - 1, F.lit(split_bytes))
        ),
    )
    range_content = F.substr(
        "content", (start + 1).cast("int"), F.lit(split_bytes + _LOOKAHEAD_BYTES)
    ).alias("content")
    ranges = ranges.select(
        "file_name",
        start,
        range_content if "content" in archives.columns else "location",
    )
    decompressed = ranges.repartition(n_tasks, "file_name", "start")
    decompressed.mapInArrow(
        partial(_decompress_ranges, split_bytes), _DECOMPRESSED_SCHEMA
    ).write.parquet(staging_path)
    decompressed = archives.sparkSession.read.schema(_DECOMPRESSED_SCHEMA).parquet(
        staging_path
    )

    by_archive = Window.partitionBy("file_name")
    preceding_ranges = by_archive.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rotation = (F.zeroifnull(F.sum("n_marks").over(preceding_ranges)) % _CRC_BITS).cast(
        "int"
    )
    rotated_crc = F.call_function(
        "shiftrightunsigned",
        F.shiftleft("crc", _CRC_BITS).bitwiseOR(F.col("crc")),
        rotation,
    )
    range_summaries = materialize(
        decompressed.where(F.isnotnull("n_marks"))
        .withColumns(
            {
                "base": F.zeroifnull(F.sum("offset").over(preceding_ranges)),
                "crc": rotated_crc.bitwiseAND(_CRC_MASK),
            }
        )
        .withColumn(
            "irregular",
            F.bool_or(F.isnull("crc")).over(by_archive)
            | (F.bit_xor("crc").over(by_archive) != 0),
        )
        .select(
            "file_name",
            "start",
            "base",
            "cut",
            "irregular",
            F.sum("offset").over(by_archive).alias("total"),
        )
    )
    valid_ranges = range_summaries.where(~F.col("irregular"))
    split_start = F.col("first")
    next_start = F.lead(split_start).over(by_archive.orderBy(split_start))
    splits = (
        valid_ranges.select(
            "file_name", "total", (F.col("base") + F.col("cut")).alias("first")
        )
        .where((split_start < F.col("total")) & (split_start % tarfile.BLOCKSIZE == 0))
        .distinct()
        .select(
            "file_name",
            split_start,
            (next_start - split_start).alias("length"),
            F.coalesce(next_start, "total").alias("end"),
        )
    )

    range_key = F.struct("file_name", "start").alias("range")
    blocks = skew_aware_join(
        decompressed.where(F.isnull("n_marks")).select("*", range_key),
        valid_ranges.select(range_key, "base"),
        "range",
    )
    blocks = blocks.select(
        "file_name", "data", (F.col("base") + F.col("offset")).alias("at")
    )
    blocks = _explode_byte_windows(
        blocks.withColumn("after", F.col("at") + F.octet_length("data")), "at", "after"
    )
    chunk_start = F.greatest(
        "at", split_start, F.col("window.number") * _JOIN_WINDOW_BYTES
    )
    chunk_end = F.least(
        "after", "end", (F.col("window.number") + 1) * _JOIN_WINDOW_BYTES
    )
    chunk_data = F.substr(
        "data",
        (chunk_start - F.col("at") + 1).cast("int"),
        (chunk_end - chunk_start).cast("int"),
    )
    chunks = skew_aware_join(
        blocks,
        materialize(_explode_byte_windows(splits, "first", "end")),
        "window",
        condition=chunk_start < chunk_end,
    )
    unsplittable = range_summaries.where(
        F.col("irregular") | (F.col("total") == 0)
    ).select("file_name")
    return (
        chunks.select(
            "window.file_name",
            split_start,
            "length",
            chunk_start.alias("offset"),
            chunk_data.alias("data"),
        ),
        unsplittable,
    )
