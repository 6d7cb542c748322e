"""Byte-level BPE encoding and decoding, and token files that support random access to individual tokens."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gazetile.llm.batches import text_bytes, slice_by_byte_size
from gazetile.operators.sequences import with_prefix_sum
from gazetile.operators.skew import skew_aware_join
from gazetile.session import new_scratch_path

# Pre-tokenization pattern. Byte-level BPE encodes each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES = np.arange(256)
_IS_ASCII_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))

_SLICE_BYTES = 2 << 20
_WORD_CACHE_BYTES = 32 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class _WordwiseEncoder:
    """Batch text encoder that caches token ids per word to avoid re-encoding repeated words.

    Texts are split only where a `SPLIT_PATTERN` match must end regardless of context: before a space not followed by
    whitespace, and between an ASCII letter and an ASCII non-letter. The result is the same as encoding the whole text.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        is_letter = _IS_ASCII_LETTER[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & _IS_NON_SPACE_START[data[1:]]
        is_boundary[offsets[1:] - 1] = (
            False  # The lookahead must not cross into the next text.
        )
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()

        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        # Build the hash table on this batch's small dictionary, which is cheap, and probe it with the cached words.
        batch_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        if len(new_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            encoded = [
                self._encode_words(list(chunk))
                for chunk in batched(new_words.to_pylist(), 4096)
            ]
            self._ids = pa.concat_arrays([self._ids, *encoded])

        word_ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(np.searchsorted(boundaries, offsets)), word_ids.values
        )


class TreeEncoder:
    """Byte-level BPE encoder implemented as a binary tree reduction.

    Encodings form a monoid under `join`, so a piece is encoded by encoding its halves and joining them.
    """

    _MEMO_BYTES = 32

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._reduce_short = lru_cache(1 << 16)(self._reduce)
        self._merge_short = lru_cache(1 << 16)(self._merge)

    def encode(self, text: str) -> list[int]:
        """Encode each `SPLIT_PATTERN` match and concatenate the ids. Tokens never span matches."""
        ranks = self._ranks
        pieces = map(str.encode, self._split(text))
        return [
            ranks[token]
            for piece in pieces
            for token in ((piece,) if piece in ranks else self._reduce(piece))
        ]

    def _reduce(self, piece: bytes) -> tuple[bytes, ...]:
        if len(piece) == 1:
            return (piece,)
        mid = len(piece) // 2
        encode = self._reduce_short if mid < self._MEMO_BYTES else self._reduce
        return self.join(encode(piece[:mid]), encode(piece[mid:]))

    def join(
        self, left: tuple[bytes, ...], right: tuple[bytes, ...]
    ) -> tuple[bytes, ...]:
        """Combine the encodings of two adjacent byte spans into the encoding of their concatenation.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding
        (Berglund and van der Merwe, 2023). This holds within each side and within a re-encoded window around their
        boundary. The window grows until it also holds at both window edges, after which no token outside can change.
        """
        if not left or not right:
            return left + right
        n_left = 1
        n_right = 1
        merge_short = self._merge_short
        while True:
            prefix = left[:-n_left]
            window = b"".join(left[-n_left:] + right[:n_right])
            suffix = right[n_right:]
            tokens = (
                merge_short(window)
                if len(window) < self._MEMO_BYTES
                else self._merge(window)
            )
            first, last = tokens[0], tokens[-1]
            left_stable = (
                not prefix
                or first == left[-n_left]
                or merge_short(prefix[-1] + first) == (prefix[-1], first)
            )
            right_stable = (
                not suffix
                or last == right[n_right - 1]
                or merge_short(last + suffix[0]) == (last, suffix[0])
            )
            if left_stable and right_stable:
                return prefix + tokens + suffix
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _merge(self, window: bytes) -> tuple[bytes, ...]:
        """Encode a byte window by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
        get_rank, size = self._ranks.get, len(window)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(window[i : i + 2], -1)) >= 0
        ]
        heapq.heapify(heap)
        while heap:
            _, start, mid, end = heapq.heappop(heap)
            if ends[start] != mid or ends[mid] != end:
                continue
            ends[start], ends[mid], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(window[prev_starts[start] : end], -1)) >= 0:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(window[start : ends[end]], -1)) >= 0:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple(
            [window[start : ends[start]] for start in range(size) if ends[start]]
        )


def _decode_tree(ids: pa.Array, token_bytes: pa.Array, leaf_size: int = 4096) -> bytes:
    """Decode token ids by splitting them recursively, looking up the bytes at each leaf and concatenating them."""
    if len(ids) <= leaf_size:
        return text_bytes(token_bytes.take(ids))[0].tobytes()
    mid = len(ids) // 2
    return _decode_tree(ids[:mid], token_bytes) + _decode_tree(ids[mid:], token_bytes)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file, in which each line holds a base64-encoded token and its id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def _make_encoder(
    spark: SparkSession, ranks_path: str
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "8m"))
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree_encoder = TreeEncoder(ranks.value)
        encoder = _WordwiseEncoder(
            lambda words: pa.array(
                list(map(tree_encoder.encode, words)), pa.list_(pa.int32())
            )
        )
        for texts in batches:
            for row_slice in slice_by_byte_size(texts, _SLICE_BYTES):
                yield encoder.encode(texts[row_slice])

    return encode


def _make_decoder(
    spark: SparkSession, ranks_path: str
) -> Callable[[Iterator[pa.Array]], Iterator[tuple]]:
    """Build an executor-side function that yields (token id lists, decoded bytes) for each batch."""
    tokens_by_rank = {rank: token for token, rank in read_ranks(ranks_path).items()}
    tokens = spark.sparkContext.broadcast(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[tuple[pa.Array, pa.Array]]:
        token_bytes = pa.array(tokens.value, pa.large_binary())
        for id_lists in batches:
            texts = [
                _decode_tree(ids.values, token_bytes) if ids.is_valid else b""
                for ids in id_lists
            ]
            yield id_lists, pa.array(texts, pa.binary())

    return decode


def encode_bpe(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add `token_ids`, the byte-level BPE encoding of the full `text`, without special tokens or a shuffle.

    Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so
    duplicates are preserved. An existing `token_ids` column is replaced; other columns pass through, including nulls.

    Token ids use more memory than the source text in every Python worker they pass through, so this limits Arrow
    batches to 8 MiB unless the session already has a limit.
    """
    encode_udf = F.arrow_udf(
        _make_encoder(documents.sparkSession, ranks_path), "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf(F.make_valid_utf8("text")))


def decode_bpe(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    decoder = _make_decoder(encoded.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (decoded for _, decoded in decoder(batches))

    return encoded.withColumn("decoded", decode("token_ids"))


def encode_and_decode_bpe(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add the same columns as `encode_bpe` followed by `decode_bpe`, with one Python worker per task instead of two."""
    encoder, decoder = (
        factory(documents.sparkSession, ranks_path)
        for factory in (_make_encoder, _make_decoder)
    )

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.StructArray.from_arrays(arrays, ["token_ids", "decoded"])
            for arrays in decoder(encoder(batches))
        )

    result_struct = encode_and_decode(F.make_valid_utf8("text"))
    return documents.drop("token_ids", "decoded").select(
        "*", F.inline(F.array(result_struct))
    )


# Token files use directly addressable codes (Brisaboa, Ladra and Navarro, 2013). Level 0 stores the lowest bits of
# every id, and each higher level stores the next bits of the ids that need them. A level's `more` bitmap flags the ids
# that continue. Its `ranks` directory counts the set bits before every 512th bit, which is used to locate an id's chunk
# in the next level.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)
_RANK_BLOCK_BYTES = 64
_LEVEL = pa.struct(
    {
        "width": pa.int32(),
        "chunks": pa.binary(),
        "more": pa.binary(),
        "ranks": pa.binary(),
    }
)
_SEGMENTS_SCHEMA = (
    "shard int, shard_offset long, n_tokens long, doc_ids array<long>, doc_offsets array<int>, "
    "levels array<struct<width: int, chunks: binary, more: binary, ranks: binary>>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def pack_ids(ids: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> list[dict]:
    """Pack a non-empty id sequence into code levels. The last level used has no bitmap or rank directory."""
    levels = []
    for width in widths:
        chunks_per_byte = 8 // width
        chunks = np.pad(
            (ids & ((1 << width) - 1)).astype(np.uint8),
            (0, -len(ids) % chunks_per_byte),
        )
        packed = sum(
            chunks[slot::chunks_per_byte] << (slot * width)
            for slot in range(chunks_per_byte)
        )
        levels.append(
            {"width": width, "chunks": packed.tobytes(), "more": b"", "ranks": b""}
        )
        has_more = (ids >> width) > 0
        if not has_more.any():
            return levels
        bitmap = np.packbits(has_more, bitorder="little")
        counts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), _RANK_BLOCK_BYTES),
            dtype=np.int64,
        )
        levels[-1].update(
            more=bitmap.tobytes(),
            ranks=(np.cumsum(counts) - counts).astype("<u4").tobytes(),
        )
        ids = ids[has_more] >> width
    raise ValueError(f"An id needs more than {sum(widths)} bits.")


def unpack_ids(levels: list[dict], n_ids: int) -> np.ndarray:
    """Unpack all ids of a segment in order. Sequential reads do not need the rank directory."""
    level, *higher_levels = levels
    width = level["width"]
    packed = np.frombuffer(level["chunks"], np.uint8)
    chunks = np.column_stack(
        [(packed >> shift) & ((1 << width) - 1) for shift in range(0, 8, width)]
    )
    ids = chunks.ravel()[:n_ids].astype(np.int32)
    if higher_levels:
        indices = np.flatnonzero(
            np.unpackbits(
                np.frombuffer(level["more"], np.uint8), bitorder="little"
            ).view(bool)
        )
        ids[indices] |= unpack_ids(higher_levels, len(indices)) << width
    return ids


def id_at(levels: list[dict], position: int) -> int:
    """Return a segment's id at `position`, reading a chunk, a rank entry and at most 64 bitmap bytes per level."""
    token_id = shift = 0
    for level in levels:
        width, bitmap = level["width"], level["more"]
        byte, bit = divmod(position * width, 8)
        token_id |= ((level["chunks"][byte] >> bit) & ((1 << width) - 1)) << shift
        if not bitmap or not (bitmap[position // 8] >> (position % 8)) & 1:
            break
        block, offset = divmod(position, 8 * _RANK_BLOCK_BYTES)
        flags = int.from_bytes(
            bitmap[block * _RANK_BLOCK_BYTES : position // 8 + 1], "little"
        ) & ((1 << offset) - 1)
        position = (
            int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
            + flags.bit_count()
        )
        shift += width
    return token_id


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level BPE with no preprocessing other than splitting by `SPLIT_PATTERN`."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (
            config["normalizer"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _tokenize_words(
    tokenizer: Tokenizer, token_sizes: np.ndarray, words: list[str]
) -> pa.ListArray:
    """Tokenize all words in one call, then split the ids per word using cumulative byte lengths."""
    (encoding,) = tokenizer.encode_batch_fast(
        [words], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.int32)
    word_ends = np.cumsum([0, *map(len, map(str.encode, words))])
    offsets = np.searchsorted(np.cumsum(token_sizes[ids]), word_ends, side="right")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _tokenize_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = 0,
    widths: Sequence[int] = CHUNK_WIDTHS,
) -> None:
    """Tokenize each full `text`, append `eos_id`, and write the ids in `doc_id` order to the new directory `path`.

    `path/segments` has one row per run of complete documents, with ids stored as directly addressable codes in chunks
    of `widths` bits. Each task writes one shard of segments, and `path/shards` records each shard's corpus offset.
    That table is written last, so incomplete output cannot be read. Arrow batches are limited as in `encode_bpe`.

    Null or empty text yields only `eos_id`, and special token strings are treated as ordinary text. Rows with duplicate
    `doc_id` values are all kept, ordered by text hash; null `doc_id` values sort last. Other columns are ignored.
    """
    if any(width not in (1, 2, 4, 8) for width in widths):
        raise ValueError("A chunk must be 1, 2, 4 or 8 bits wide.")
    spark = documents.sparkSession
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "8m"))
    driver_tokenizer = Tokenizer.from_file(tokenizer_path)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    use_word_cache = _is_plain_byte_level_bpe(driver_tokenizer)
    # A byte-level vocabulary represents each byte as one character.
    sizes = np.array(
        [
            len(driver_tokenizer.id_to_token(i) or "")
            for i in range(max(driver_tokenizer.get_vocab().values()) + 1)
        ]
    )
    broadcast_state = spark.sparkContext.broadcast(
        {"tokenizer": driver_tokenizer, "sizes": sizes}
    )

    def to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Python workers reuse broadcast values across tasks, so the word cache stored here is reused too.
        state = broadcast_state.value
        tokenizer = state["tokenizer"]
        tokenizer.encode_special_tokens = True
        encoder = state.setdefault(
            "encoder",
            _WordwiseEncoder(partial(_tokenize_words, tokenizer, state["sizes"])),
        )
        shard_offset = 0
        for batch in batches:
            for row_slice in slice_by_byte_size(batch["text"], _SLICE_BYTES):
                texts = batch["text"][row_slice]
                id_lists = (
                    encoder.encode(texts)
                    if use_word_cache
                    else _tokenize_texts(tokenizer, texts)
                )
                offsets = id_lists.offsets.to_numpy()
                ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id)
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][:1],
                        "shard_offset": [shard_offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(texts)], batch["doc_id"][row_slice]
                        ),
                        "doc_offsets": [
                            offsets + np.arange(len(offsets), dtype=np.int32)
                        ],
                        "levels": pa.array([pack_ids(ids, widths)], pa.list_(_LEVEL)),
                    }
                )
                shard_offset += len(ids)

    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .select(
            F.spark_partition_id().alias("shard"),
            "doc_id",
            F.make_valid_utf8("text").alias("text"),
        )
        .mapInArrow(to_segments, _SEGMENTS_SCHEMA)
        .write.option("parquet.block.size", 16 << 20)
        .option("parquet.page.size.row.check.min", 1)
        .parquet(f"{path}/segments", compression="none")
    )
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = with_prefix_sum(shards, [F.asc("shard")], F.col("n_tokens"), "shard_start")
    shards.select("shard", "shard_start").write.parquet(f"{path}/shards")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments and add `segment_start`, the corpus offset of each segment's first token."""
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    joined = skew_aware_join(segments, shards, "shard")
    return joined.withColumn(
        "segment_start", F.col("shard_start") + F.col("shard_offset")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its corpus token offset) and `token_ids`, including the EOS id."""

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                segment = row.as_py()
                offsets = np.array(segment["doc_offsets"], np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                        "start": segment["segment_start"]
                        + offsets[:-1].astype(np.int64),
                        "token_ids": pa.ListArray.from_arrays(
                            offsets, unpack_ids(segment["levels"], offsets[-1])
                        ),
                    }
                )

    segments = _read_segments_with_offsets(spark, path).select(
        "segment_start", "doc_ids", "doc_offsets", "levels"
    )
    return segments.mapInArrow(
        to_documents, "doc_id long, start long, token_ids array<int>"
    )


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the `token_id` at each distinct `position` in the stored corpus without decoding adjacent tokens.

    Null and out-of-range positions are dropped.
    """

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                segment = row.as_py()
                ids = [
                    id_at(segment["levels"], pos - segment["segment_start"])
                    for pos in segment["positions"]
                ]
                yield pa.record_batch(
                    {
                        "position": segment["positions"],
                        "token_id": pa.array(ids, pa.int32()),
                    }
                )

    # Match positions to segments with an equi-join on pages of 2**20 tokens.
    segments = _read_segments_with_offsets(positions.sparkSession, path)
    first_pos = F.col("segment_start")
    last_pos = F.col("segment_start") + F.col("n_tokens") - 1
    pages = F.explode(
        F.sequence(F.shiftright(first_pos, 20), F.shiftright(last_pos, 20))
    ).alias("page")
    positions_by_segment = (
        positions.select(F.col("position").cast("long"))
        .distinct()
        .withColumn("page", F.shiftright("position", 20))
        .join(segments.select("segment_start", "n_tokens", pages), "page")
        .where(F.col("position").between(first_pos, last_pos))
        .groupBy("segment_start")
        .agg(F.collect_list("position").alias("positions"))
    )
    matched_segments = segments.select("segment_start", "levels").join(
        positions_by_segment, "segment_start"
    )
    return matched_segments.mapInArrow(look_up_tokens, "position long, token_id int")


def _to_little_endian(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Serialize each list of ids as little-endian unsigned 32-bit integers."""
    for id_lists in batches:
        offsets = id_lists.offsets.to_numpy()
        ids = id_lists.flatten().to_numpy().view("<u4")
        buffers = [None, pa.py_buffer(4 * (offsets - offsets[0])), pa.py_buffer(ids)]
        yield pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded bytes."""
    ranks_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
    documents = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return decode_bpe(encode_bpe(documents, ranks_path), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.arrow_udf(_to_little_endian, "binary")("token_ids"), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read it back, and return each document's offset, token count and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        spark.read.parquet(f"{input_dir}/documents.parquet"), path, tokenizer_path
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.crc32(F.arrow_udf(_to_little_endian, "binary")("token_ids")).alias(
            "ids_crc32"
        ),
    )
