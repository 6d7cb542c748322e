"""Compare inner product search with SQL and with a brute-force search using Python integers."""

import math

import duckdb
import numpy as np
from pyspark.sql import functions as F

from gazetile.llm import search
from gazetile.llm.search import InnerProductIndex, Vectors

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(
    queries: list[tuple], rows: list[tuple], k: int, exclude_self: bool
) -> list[tuple]:
    def quantize_valid_rows(table: list[tuple]) -> list[tuple]:
        non_null_rows = (row for row in table if None not in row and None not in row[1])
        return [
            (i, [math.floor(256 * x) for x in vector])
            for i, vector in non_null_rows
            if all(map(math.isfinite, vector))
        ]

    results = []
    candidates = quantize_valid_rows(rows)
    for query_id, query in quantize_valid_rows(queries):
        scores = (
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id or not exclude_self
        )
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def make_anisotropic_vectors(n: int) -> np.ndarray:
    """Generate 24-dimensional vectors with widely varying norms that lie near a 4-dimensional subspace."""
    rng = np.random.default_rng(5)
    noisy_low_rank = rng.normal(size=(n, 4)) @ rng.normal(
        size=(4, 24)
    ) + 0.05 * rng.normal(size=(n, 24))
    return noisy_low_rank * rng.lognormal(size=(n, 1))


def test_top_inner_products(spark, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(search.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert expected and sorted(
        search.top_inner_products(spark, folder).collect()
    ) == sorted(expected)


def test_prunes_low_norm_shards_and_splits_duplicates_across_shards(
    spark, either_join, monkeypatch
):
    vectors = make_anisotropic_vectors(900)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = InnerProductIndex(spark.createDataFrame(rows, SCHEMA), shard_cells=24 * 50)
    probe_counts = []
    best_in_shards = index._best_in_shards

    def record_probe_count(probes, *args):
        probe_counts.append(probes.count())
        return best_in_shards(probes, *args)

    monkeypatch.setattr(index, "_best_in_shards", record_probe_count)
    actual = index.search(spark.createDataFrame(rows[:120], SCHEMA), 5, skip_own=True)
    assert sorted(actual.collect()) == brute_force_search(rows[:120], rows, 5, True)
    assert sum(probe_counts) < 120 * 18 / 4
    assert {size for _, size in index._vectors.groupBy("shard").count().collect()} == {
        50
    }


def test_prunes_most_pairs_of_unit_vectors_before_exact_scoring(spark, monkeypatch):
    vectors = make_anisotropic_vectors(5000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    basis = search.leading_directions(embeddings, 24, 256, 0.99)
    pair_counts = []
    exact_scores = search.exact_scores
    shard = Vectors.of(np.arange(5000), np.floor(256 * vectors), basis)
    queries = shard.take(slice(100))
    shard = shard.take(np.argsort(-shard.length))

    def record_pair_count(queries, query_indices, *args):
        pair_counts.append(len(query_indices))
        return exact_scores(queries, query_indices, *args)

    monkeypatch.setattr(search, "exact_scores", record_pair_count)
    _, _, scores = search.search_shard(
        queries, np.full(100, -(2**63)), shard, 3, skip_own=False
    )
    assert (
        scores.reshape(100, 3)
        == -np.sort(-queries.components @ shard.components.T)[:, :3]
    ).all()
    assert basis.shape == (24, 4) and sum(pair_counts) < 100 * 5000 / 50


def test_edge_case_rows(spark, many_partitions):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (-3, [0.0, 0.0]),
        (4, []),
        (5, [-1.0]),
        (6, [0.25] * 5000),
        (7, [2.0**22 + 1 / 256, 3 / 256]),
        (8, [1e30, -1e30]),
        (9, [-1e30, -1e35]),
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 1.0]),
        (13, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(("Length", "shard", "a.`b"), F.lit("x"))
    )
    index = InnerProductIndex(embeddings, shard_cells=20_000)
    for k, exclude_self in ((2, True), (20, False)):
        assert sorted(
            index.search(embeddings, k, exclude_self).collect()
        ) == brute_force_search(rows, rows, k, exclude_self)


def test_empty_index_and_empty_queries(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert (
        InnerProductIndex(empty_df).search(single_row_df, 5).collect()
        == InnerProductIndex(single_row_df).search(empty_df, 5).collect()
        == []
    )
