"""Deduplicate repeated line sequences across a corpus, such as boilerplate and quoted passages.

Documents are split with content-defined chunking: boundaries depend only on nearby lines. A passage shared by two
documents is therefore chunked the same way at any offset, and its chunks can be matched by grouping. Lines at the edges
of a passage may share a chunk with unrelated lines, so boundary-independent overlapping chunks are compared as well.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gazetile.functions import named
from gazetile.session import materialize
from gazetile.sources.filesystem import working_folder

_HASH_MASK = (1 << 63) - 1
_HASH_BASE = 0x1E3779B97F4A7C15
_CHUNKS_TYPE = pa.list_(
    pa.struct(
        {"fingerprint": pa.int64(), "first_line": pa.int32(), "n_lines": pa.int32()}
    )
)


def line_chunks(text: bytes, window_size: int = 2) -> list[tuple[int, int, int]]:
    """Split text into content-defined chunks, returned as (fingerprint, 1-based first line, line count).

    A rolling hash is computed over the hashes of the last `window_size` non-blank lines, and a chunk ends at each
    strict local minimum. Two such minima are never adjacent, so a chunk has at least two non-blank lines, and three on
    average.
    """
    lines = text.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    line_hashes = [xxh3_64_intdigest(lines[index]) for index in nonblank_indices]

    rolling = []
    window_hash = 0
    outgoing_factor = _HASH_BASE**window_size
    for index, incoming_hash in enumerate(line_hashes):
        outgoing_hash = line_hashes[index - window_size] if index >= window_size else 0
        window_hash = (
            window_hash * _HASH_BASE + incoming_hash - outgoing_hash * outgoing_factor
        ) & _HASH_MASK
        rolling.append(window_hash)
    boundaries = [
        i + 1
        for i in range(1, len(nonblank_indices) - 2)
        if rolling[i - 1] > rolling[i] < rolling[i + 1]
    ]
    ranges = pairwise([0, *boundaries, len(nonblank_indices)])
    spans = [
        (nonblank_indices[start], nonblank_indices[end - 1] + 1)
        for start, end in ranges
        if end - start > 1
    ]
    return [
        (
            xxh3_64_intdigest(b"\n".join(lines[start:end])) & _HASH_MASK,
            start + 1,
            end - start,
        )
        for start, end in spans
    ]


def overlapping_chunks(
    text: bytes, passage_words: int | None = 50
) -> list[tuple[int, int, int]]:
    """Return overlapping chunks that are independent of surrounding lines, in the same format as `line_chunks`.

    For each line, emit the shortest span of more than `passage_words` words that starts there and the shortest that
    ends there. These cover any passage of that length without extending past it: each line either ends such a span
    within the passage or falls in the span starting at the passage's first line. No chunk starts or ends with a blank
    line.

    Each pair of consecutive identical lines is also a chunk. The rolling hash is constant over a run of identical lines
    and finds no boundary there, but the pairs match each other and those in any other run of that line, of any length.
    """
    lines = text.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    spans = {
        (prev, curr + 1)
        for prev, curr in pairwise(nonblank_indices)
        if lines[prev] == lines[curr]
    }

    if passage_words is not None:
        word_offsets = [
            0,
            *accumulate(len(line.split(None, passage_words)) for line in lines),
        ]
        for index in nonblank_indices:
            end = bisect_right(word_offsets, word_offsets[index] + passage_words)
            if end <= len(lines):
                spans.add((index, end))
            start = (
                bisect_left(word_offsets, word_offsets[index + 1] - passage_words) - 1
            )
            if start >= 0:
                spans.add((start, index + 1))
    return [
        (
            xxh3_64_intdigest(b"\n".join(lines[start:end])) & _HASH_MASK,
            start + 1,
            end - start,
        )
        for start, end in spans
    ]


def remove_repeated_chunks(
    documents: DataFrame, window_size: int = 2, passage_words: int | None = 50
) -> DataFrame:
    """Remove chunks from `text` that are byte-identical to an earlier chunk in the corpus.

    Chunks come from `line_chunks` and `overlapping_chunks`. A duplicate sequence of whole lines with more than
    `passage_words` words is removed entirely, regardless of context. The first occurrence, ordered by `doc_id` and then
    line number, is kept, except for lines that also belong to a duplicate chunk. The first copy of every line is
    therefore kept, and is the only one kept from a run of three or more identical lines. A single short line is never
    removed on its own, and with `passage_words=None` neither is a long one. Adds or replaces `n_lines_removed`.

    All rows are returned. Text without duplicate chunks, including null or empty text, is unchanged, and text made up
    entirely of duplicates becomes empty. Rows with the same ID and text are treated as one document and get the same
    result. Null IDs sort first. Other columns pass through.
    """

    @F.arrow_udf("array<struct<fingerprint: long, first_line: int, n_lines: int>>")
    def extract_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch)
            distinct = [
                list(
                    {
                        *line_chunks(text, window_size),
                        *overlapping_chunks(text, passage_words),
                    }
                )
                for text in texts
            ]
            yield pa.array(distinct, _CHUNKS_TYPE)

    # Include the text hash in the key to distinguish documents with null or duplicate IDs.
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    position_cols = ["key", "first_line", "n_lines"]

    # Duplicate groups are only aggregated, and the results are joined back on position. Even a chunk found in a third
    # of the corpus is partially aggregated before each shuffle and never becomes a hot join key.
    with working_folder(documents.sparkSession, "line-chunks") as folder:
        documents.select(
            doc_key, F.inline(extract_chunks(F.col("text").cast("binary")))
        ).write.parquet(folder)
        chunks = documents.sparkSession.read.parquet(folder)
        unique_chunks = (
            chunks.groupBy("fingerprint")
            .agg(F.count("*").alias("n"), F.min(F.struct(*position_cols)).alias("only"))
            .where(F.col("n") == 1)
            .select("only.*")
        )
        candidates = materialize(
            chunks.join(unique_chunks, position_cols, "left_anti")
            .groupBy("key")
            .agg(
                F.collect_set(F.struct("fingerprint", "first_line", "n_lines")).alias(
                    "suspects"
                )
            )
        )

    # Only chunks with a duplicate fingerprint are shuffled as text for exact comparison. The documents are joined twice
    # on their key, and Spark reuses one shuffle for both joins unless the documents have extra columns.
    passthrough = F.struct(*map(named, documents.drop("doc_id", "text").columns))
    keyed_docs = documents.select(doc_key, "text", passthrough.alias("others"))
    candidate_texts = (
        keyed_docs.join(candidates, "key")
        .select("key", "suspects", F.split("text", "\n").alias("lines"))
        .select("key", "lines", F.inline("suspects"))
        .select(
            *position_cols,
            "fingerprint",
            F.array_join(F.slice("lines", "first_line", "n_lines"), "\n").alias(
                "chunk"
            ),
        )
    )
    first_seen = candidate_texts.groupBy("fingerprint", "chunk").agg(
        F.min(F.struct(*position_cols)).alias("first")
    )
    line_numbers = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    lines_to_remove = (
        candidates.select("key", F.inline("suspects"))
        .join(first_seen.select("first.*"), position_cols, "left_anti")
        .select("key", F.explode(line_numbers).alias("line"))
        .groupBy("key")
        .agg(F.collect_set("line").alias("removed"))
    )

    annotated_docs = keyed_docs.join(lines_to_remove, "key", "left").withColumn(
        "lines", F.split("text", "\n")
    )
    lines_to_keep = F.array_except(F.sequence(F.lit(1), F.size("lines")), "removed")
    deduped_text = F.array_join(
        F.transform(lines_to_keep, lambda line_no: F.element_at("lines", line_no)), "\n"
    )
    output_cols = {
        name: F.col("others")[name]
        for name in documents.drop("n_lines_removed").columns
    } | {
        "doc_id": F.col("key.doc_id"),
        "text": F.when(F.col("removed").isNull(), F.col("text")).otherwise(
            deduped_text
        ),
        "n_lines_removed": F.zeroifnull(F.array_size("removed")).cast("long"),
    }
    return annotated_docs.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate chunks removed, along with the number of lines removed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text"
    )
    return remove_repeated_chunks(documents)
