"""Count 64-bit hashes across all blocks of a corpus and return the global counts of repeated hashes to each block.

Counts are shuffled as packed binary values, one row per sender and receiver. If every block wrote to every bucket, the
row count would grow quadratically with corpus size, so a large corpus is aggregated in several shuffle stages (hops).
In each hop, a task sums one hash range over a bounded number of senders and partitions it into the same number of
subranges. The totals are then propagated back through the same hops in reverse.

Hashes that collide on a counter are overcounted, but all blocks see the same count.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.llm.batches import text_bytes
from gazetile.operators.skew import cogroup_by_keys

# After the first hop, `block` identifies a group of blocks. A `bucket` is a counter range; a slot is an offset in it.
COUNTS_SCHEMA = "block long, bucket long, slots binary, counts binary"

_MAX_FAN_OUT = 1024
_MAX_COUNT = 0xFFFFFFFF


def _pack_integers(values: np.ndarray, offsets: np.ndarray, kind: type) -> pa.Array:
    """Pack the integers between consecutive offsets into one binary value, which Spark shuffles as opaque bytes."""
    values = values.astype(kind)
    buffers = [
        None,
        pa.py_buffer((values.itemsize * offsets).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_integers(
    column: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `_pack_integers` into its integers and row offsets."""
    data, offsets = text_bytes(column.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


class CountExchange(NamedTuple):
    """A count aggregation plan: `n_hops` shuffles, in each of which a task writes to at most `fan_out` others."""

    fan_out: int
    n_hops: int

    @classmethod
    def between(cls, n_blocks: int) -> CountExchange:
        """Create the exchange with the fewest hops in which each task receives about one block's worth of data."""
        n_hops = next(n for n in count(1) if _MAX_FAN_OUT**n >= n_blocks)
        return cls(next(n for n in count(1) if n**n_hops >= n_blocks), n_hops)

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to counter IDs, with the final hop's bucket in the upper 32 bits and the slot in the lower 32."""
        return ((hashes >> 32) * np.uint64(self.fan_out**self.n_hops) >> 32 << 32) | (
            hashes & np.uint64(0xFFFFFFFF)
        )

    def _bucket_width(self, hop: int) -> np.uint64:
        return np.uint64(self.fan_out ** (self.n_hops - hop) << 32)

    def _slot_kind(self, hop: int) -> type:
        return np.uint32 if hop == self.n_hops else np.uint64

    def _contents(
        self, hop: int, slots: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        counts = np.minimum(counts, _MAX_COUNT)
        return {
            "slots": _pack_integers(slots, offsets, self._slot_kind(hop)),
            "counts": _pack_integers(counts, offsets, np.uint32),
        }

    def _sent(
        self, hop: int, block: int, counter_ids: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack distinct, ascending counter IDs and their counts into one row per bucket."""
        buckets, slots = np.divmod(counter_ids, self._bucket_width(hop))
        starts = np.flatnonzero(np.diff(buckets.view(np.int64), prepend=-1))
        payload = self._contents(
            hop, slots, counts, np.append(starts, len(counter_ids))
        )
        return pa.table(
            {
                "block": np.full(len(starts), block),
                "bucket": buckets[starts].view(np.int64),
                **payload,
            }
        )

    def _received(self, hop: int, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack rows into counter IDs and counts."""
        slots, offsets = _unpack_integers(rows["slots"], self._slot_kind(hop))
        bucket_starts = rows["bucket"].to_numpy().astype(
            np.uint64
        ) * self._bucket_width(hop)
        return (
            np.repeat(bucket_starts, np.diff(offsets)) + slots,
            _unpack_integers(rows["counts"], np.uint32)[0],
        )

    def _passed_on(self, hop: int, partial_counts: pa.Table) -> pa.Table:
        counter_ids, counts = self._received(hop, partial_counts)
        counter_ids, inverse = np.unique(counter_ids, return_inverse=True)
        return self._sent(
            hop + 1,
            partial_counts["group"][0].as_py(),
            counter_ids,
            np.bincount(inverse, counts),
        )

    def _answers(
        self, hop: int, partial_counts: pa.Table, totals: np.ndarray
    ) -> pa.Table:
        """Pack the totals greater than one for each sender. `totals` has one value per slot in `partial_counts`."""
        (slots, offsets), repeated_idx = _unpack_integers(
            partial_counts["slots"], self._slot_kind(hop)
        ), np.flatnonzero(totals > 1)
        offsets = np.searchsorted(repeated_idx, offsets)
        payload = self._contents(
            hop, slots[repeated_idx], totals[repeated_idx], offsets
        )
        return pa.table(
            {
                "block": partial_counts["block"],
                "bucket": partial_counts["bucket"],
                **payload,
            }
        ).filter(np.diff(offsets) > 0)

    def _summed(self, partial_counts: pa.Table) -> pa.Table:
        slots, counts = (
            _unpack_integers(partial_counts[name], np.uint32)[0]
            for name in ("slots", "counts")
        )
        _, inverse = np.unique(slots, return_inverse=True)
        return self._answers(
            self.n_hops, partial_counts, np.bincount(inverse, counts)[inverse]
        )

    def _looked_up(
        self, hop: int, counter_ids: np.ndarray, totals: pa.Table
    ) -> np.ndarray:
        repeated_ids, counts = self._received(hop, totals)
        return (
            pa.array(counts)
            .take(pc.index_in(counter_ids, pa.array(repeated_ids)))
            .fill_null(1)
            .to_numpy()
        )

    def _passed_back(
        self, hop: int, partial_counts: pa.Table, totals: pa.Table
    ) -> pa.Table:
        return self._answers(
            hop,
            partial_counts,
            self._looked_up(hop + 1, self._received(hop, partial_counts)[0], totals),
        )

    def tally(self, block: int, hashes: np.ndarray) -> pa.Table:
        """Pre-aggregate one block's hashes inside a task, so each is shuffled once regardless of its frequency."""
        return self._sent(
            1, block, *np.unique(self._counters(hashes), return_counts=True)
        )

    def totals(self, partial_counts: DataFrame, hop: int = 1) -> DataFrame:
        """Aggregate all `tally` rows and return, per `block`, the totals of its hashes that occur more than once."""
        if hop == self.n_hops:
            return partial_counts.groupBy("bucket").applyInArrow(
                lambda rows: self._summed(rows), COUNTS_SCHEMA
            )
        block, bucket = F.col("block"), F.col("bucket")
        keyed_counts = partial_counts.withColumns(
            {"group": F.floor(block / self.fan_out), "range": bucket}
        )
        merged_counts = keyed_counts.groupBy("group", "range").applyInArrow(
            lambda rows: self._passed_on(hop, rows), COUNTS_SCHEMA
        )
        keyed_totals = self.totals(merged_counts, hop + 1).withColumns(
            {"group": block, "range": F.floor(bucket / self.fan_out)}
        )
        cogrouped = cogroup_by_keys(keyed_counts, keyed_totals, "group", "range")
        return cogrouped.applyInArrow(
            lambda rows, totals: self._passed_back(hop, rows, totals), COUNTS_SCHEMA
        )

    def frequencies(self, hashes: np.ndarray, totals: pa.Table) -> np.ndarray:
        """Look up the corpus-wide frequency of a block's hashes inside a task, using that block's rows of `totals`."""
        return self._looked_up(1, self._counters(hashes), totals)
