"""Test the multi-stage count exchange against a local count of all hashes."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gazetile.llm.counting import COUNTS_SCHEMA, CountExchange


@pytest.mark.parametrize(
    "exchange", [CountExchange(20, 1), CountExchange(5, 2), CountExchange(3, 3)]
)
def test_each_block_receives_global_hash_counts(spark, exchange):
    rng = np.random.default_rng(0)
    hash_pool = np.append(
        rng.integers(2**64, size=3000, dtype=np.uint64),
        np.array([0, 2**64 - 1], np.uint64),
    )
    blocks = [
        hash_pool[:0],
        *(np.append(rng.choice(hash_pool, 200), hash_pool[-2:]) for _ in range(19)),
    ]
    expected = Counter(np.concatenate(blocks).tolist())

    partial_counts = [
        exchange.tally(block_id, hashes) for block_id, hashes in enumerate(blocks)
    ]
    assert max(map(len, partial_counts)) <= exchange.fan_out
    totals = exchange.totals(
        spark.createDataFrame(pa.concat_tables(partial_counts), COUNTS_SCHEMA)
    ).toArrow()
    for block_id, hashes in enumerate(blocks):
        actual = exchange.frequencies(
            hashes, totals.filter(pc.field("block") == block_id)
        )
        assert actual.tolist() == [expected[value] for value in hashes.tolist()]


@pytest.mark.parametrize(
    "n_blocks, expected",
    [(1, (1, 1)), (1024, (1024, 1)), (7680, (88, 2)), (25e6, (293, 3))],
)
def test_fan_out_stays_bounded_as_corpus_grows(n_blocks, expected):
    assert CountExchange.between(int(n_blocks)) == expected
