"""Vectorised access to the bytes and words of an Arrow batch of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to each text's size, which also caps the number of rows in a slice.
_ROW_BYTES = 256


def slice_by_byte_size(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a batch into slices of about `max_bytes` to keep per-byte and per-word arrays small.

    Individual texts are never split: an oversized text gets its own slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and offsets such that text i is `data[offsets[i]:offsets[i + 1]]`.

    Nulls are treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the vocabulary, and the vocabulary and text indices of each word in order."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    words = parts.flatten().filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        pc.list_parent_indices(parts).filter(is_word).to_numpy(),
    )
