"""Compare mixing targets with a pure-Python reference, and sampled copies with the targets."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from gazetile.llm import mixing

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes: dict) -> dict:
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    remaining, targets = 1.5 * sum(sizes.values()), {}
    while True:
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del uncapped_weights[source]


def test_source_mix(spark, folder, corpus):
    actual = sorted(mixing.source_mix(spark, folder).collect())
    by_source = defaultdict(list)
    for row, document in zip(actual, corpus, strict=True):
        assert row.size == len(re.findall(mixing.WORD_PATTERN, document["text"] or ""))
        by_source[document["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, rate = by_source[source], target / sizes[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))
            for row in rows
        )
        stddev = math.sqrt(rate % 1 * (1 - rate % 1) * sum(row.size**2 for row in rows))
        assert abs(sum(row.taken for row in rows) - target) <= 4 * stddev + 1e-6


def test_skewed_source_is_downsampled_independently_of_partitioning(spark, either_join):
    source = (
        F.when(F.col("id") < 12_000, "hot")
        .when(F.col("id") < 19_000, "books")
        .otherwise("unlisted")
    )
    documents = (
        spark.range(20_000)
        .select("id", source, F.lit("a"))
        .toDF("doc_id", "source", "text")
    )

    def collect_mix(df, seed: int = 0) -> list[tuple]:
        result = mixing.mix_sources(
            df, {"hot": 1, "books": 3}, total_share=0.6, seed=seed
        )
        return sorted(result.select("source", "doc_id", "copy").collect())

    actual = collect_mix(documents)
    assert Counter(row.source for row in actual) == pytest.approx(
        {"hot": 3000, "books": 9000}, rel=0.05
    )
    assert actual == collect_mix(documents.repartition(3)) != collect_mix(
        documents, seed=1
    ) and len(set(actual)) == len(actual)


def test_small_sources_with_uneven_document_sizes_approximate_targets(spark):
    rows = [
        (doc_id, f"source {doc_id % 12}", "word " * (1 + doc_id // 12) ** 2)
        for doc_id in range(240)
    ]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(documents, [1], total_share=0.5)
    totals = (
        mixed.groupBy("source", "target").agg(F.sum("size").alias("taken")).collect()
    )
    # Sampling takes every other document by size: all odd or all even squares. The one-word document is sampled independently.
    assert len(totals) == 12 and {abs(row.taken - row.target) for row in totals} <= {
        105,
        106,
    }


def test_fractional_upsampling_rate_applies_to_long_and_short_texts(spark):
    text = F.repeat(F.lit("word "), F.when(F.col("id") < 1000, 600).otherwise(20))
    source = (F.col("id") % 1000).cast("string")
    documents = (
        spark.range(21_000).select("id", source, text).toDF("doc_id", "source", "text")
    )
    extra_copies = (
        mixing.mix_sources(documents, [1], total_share=1.3)
        .where("copy = 2")
        .groupBy("size")
        .count()
    )
    assert dict(extra_copies.collect()) == {
        600: pytest.approx(300, abs=45),
        20: pytest.approx(6000, abs=45),
    }


def test_skewed_source_join_preserves_map_column(spark, without_broadcasts):
    documents = spark.createDataFrame(
        [(doc_id, f"{doc_id // 200 * doc_id}", "a") for doc_id in range(260)], SCHEMA
    )
    mixed = mixing.mix_sources(
        documents.withColumn("tags", F.create_map("source", "doc_id")),
        [1],
        total_share=2,
    )
    assert Counter(row.tags == {row.source: row.doc_id} for row in mixed.collect()) == {
        True: 520
    }


def test_edge_case_rows(spark, many_partitions):
    rows = [
        (1, "😀", "a b"),
        (1, "😀", "a b"),
        (2, "Ａ", "word " * 300_000),
        (3, None, "a\vb\N{NO-BREAK SPACE}c d"),
        (4, "empty", None),
        (5, "empty", ""),
        (None, "", "no id"),
    ]
    documents = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(("key", "Size", "copy"), F.lit("x"))
    )
    targets = reference_targets({"😀": 4, "Ａ": 300_000, None: 3, "empty": 0, "": 2})
    actual = mixing.mix_sources(documents, keep_unused=True).collect()
    assert {row.source: row.target for row in actual} == pytest.approx(targets) and {
        row.key for row in actual
    } == {"x"}
    copies = Counter((row.doc_id, row.copy) for row in actual if row.doc_id != 2)
    assert copies == {
        (1, 1): 2,
        (1, 2): 2,
        (3, 1): 1,
        (3, 2): 1,
        (4, 0): 1,
        (5, 0): 1,
        (None, 1): 1,
        (None, 2): 1,
    }


def test_total_share_exceeding_all_caps_and_empty_input(spark):
    documents = spark.createDataFrame([(1, "a", "x"), (2, "b", "x y")], SCHEMA)
    assert sorted(
        mixing.mix_sources(documents, total_share=5).select("target").collect()
    ) == [(2,), (2,), (4,), (4,)]
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
