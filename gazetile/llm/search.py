"""Exact maximum inner product search (MIPS), based on Li, Chan, Yiu and Mamoulis (FEXIPRO, 2017).

Vectors are sorted by descending norm and split into shards. By Cauchy-Schwarz no score exceeds the product of the two
norms, so a query terminates as soon as that product falls below its k-th best score. Each query first searches the
shard with the largest norms, and is then routed only to the shards that can still improve its top k.

Within a shard, both sides are projected onto the leading singular vectors of the data, which account for most of a
score. The partial inner product over those, plus the product of the residual norms, gives a second upper bound. Exact
scores are computed only for the pairs whose bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetile.operators.sequences import with_prefix_sum
from gazetile.operators.skew import skew_aware_join, cogroup_by_keys
from gazetile.session import materialize, materialize_with_metrics

# Components beyond this limit are not rotated. They count towards the residual norm, so the bounds still hold.
_ROTATED_COMPONENTS = 1024
# Fraction of the squared norm added to the residual. It far exceeds any rounding error in a bound.
_BOUND_TOLERANCE = 1e-9
# Maximum elements per working array, and maximum shard vectors whose bounds are computed in one step.
_STEP_CELLS = 1 << 20
_STEP_VECTORS = 1024
_LONG = np.iinfo(np.int64)

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.components, other.components)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


class Vectors(NamedTuple):
    """Quantised vectors with their norms (`length`) and `sketch`: the leading rotated components and residual norm."""

    ids: np.ndarray
    components: np.ndarray
    length: np.ndarray
    sketch: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, components: np.ndarray, basis: np.ndarray) -> Vectors:
        width = min(components.shape[1], len(basis))
        head = components[:, :width] @ basis[:width]
        sq_norms = np.einsum("ij,ij->i", components, components)
        residual = np.sqrt(
            np.maximum(sq_norms - np.einsum("ij,ij->i", head, head), 0)
            + _BOUND_TOLERANCE * sq_norms
        )
        return cls(
            ids,
            components,
            np.sqrt(sq_norms * (1 + _BOUND_TOLERANCE)),
            np.column_stack([head, residual]),
        )

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(*(column[rows] for column in self))


def _quantise(vectors: pa.Array | pa.ChunkedArray, scale: float) -> np.ndarray:
    """Return floor(scale * x) as a matrix of doubles, zero-padding shorter vectors."""
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = pc.list_flatten(vectors).cast(pa.float64()).fill_null(np.nan).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.floor(values * scale)
    return matrix


def _quantised_slices(vectors: pa.Array, scale: float) -> Iterator[np.ndarray]:
    batch_size = max(
        _STEP_CELLS // (pc.max(pc.list_value_length(vectors)).as_py() or 1), 1
    )
    return (
        _quantise(vectors[start : start + batch_size], scale)
        for start in range(0, len(vectors), batch_size)
    )


def exact_scores(
    queries: Vectors, query: np.ndarray, shard: Vectors, row: np.ndarray
) -> np.ndarray:
    """Compute exact inner products of (query, row) pairs, using doubles below 2 ** 53 and Python integers otherwise."""
    width = min(queries.components.shape[1], shard.components.shape[1])
    scores = np.zeros(len(query), np.int64)
    batch_size = max(_STEP_CELLS // max(width, 1), 1)
    is_large = queries.length[query] * shard.length[row] >= 2.0**53
    float_safe_pairs = np.flatnonzero(~is_large)
    for pairs in np.split(
        float_safe_pairs, range(batch_size, len(float_safe_pairs), batch_size)
    ):
        operands = (
            queries.components[query[pairs], :width],
            shard.components[row[pairs], :width],
        )
        scores[pairs] = np.einsum("ij,ij->i", *operands)
    for pair in np.flatnonzero(is_large):
        total = sum(
            int(a) * int(b)
            for a, b in zip(
                queries.components[query[pair]], shard.components[row[pair]]
            )
        )
        scores[pair] = min(max(total, _LONG.min), _LONG.max)
    return scores


def search_shard(
    queries: Vectors, min_scores: np.ndarray, shard: Vectors, k: int, skip_own: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, id, score) for each query's top `k` matches in a shard that reach its minimum score.

    The shard must be sorted by descending norm. Batches start small so that the pruning thresholds rise early.
    """
    min_scores = min_scores.copy()
    top_k = np.empty((3, 0), np.int64)
    start, batch_size = 0, k + 1
    while start < len(shard.ids):
        # Scores are clamped to the minimum long, so that threshold is always met regardless of the bound.
        thresholds = np.where(min_scores == _LONG.min, -np.inf, min_scores)
        active = np.flatnonzero(queries.length * shard.length[start] >= thresholds)
        if not len(active):
            break
        bounds = queries.sketch[active] @ shard.sketch[start : start + batch_size].T
        query, row = np.nonzero(bounds >= thresholds[active, None])
        query, row = active[query], start + row
        candidates = np.stack(
            [query, shard.ids[row], exact_scores(queries, query, shard, row)]
        )
        is_self_match = skip_own & (shard.ids[row] == queries.ids[query])
        top_k = np.hstack(
            [
                top_k,
                candidates[:, (candidates[2] >= min_scores[query]) & ~is_self_match],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        min_scores[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
        start = start + batch_size
        batch_size = min(2 * batch_size, _STEP_VECTORS)
    return top_k[0], top_k[1], top_k[2]


def _filter_valid_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Return the valid (vec_id, embedding) rows, with the norm of the quantised vector as `length`."""

    def compute_norms(vectors: pa.Array) -> pa.Array:
        with np.errstate(over="ignore", invalid="ignore"):
            batch_norms = [
                np.linalg.norm(matrix, axis=1)
                for matrix in _quantised_slices(vectors, scale)
            ]
        norms = np.concatenate([np.empty(0), *batch_norms])
        return pa.array(norms, mask=~np.isfinite(norms))

    # Mark the UDF nondeterministic so Spark does not evaluate it for both the filter and the projection.
    norm = F.arrow_udf(compute_norms, "double").asNondeterministic()("embedding")
    return df.select(
        F.col("vec_id").cast("long"), "embedding", norm.alias("length")
    ).dropna()


def leading_directions(
    vectors: DataFrame, width: int, scale: float, energy: float
) -> np.ndarray:
    """Return, as columns, the fewest right singular vectors that capture fraction `energy` of the data's squared norm.

    They are computed from the Gram matrix of the first `width` components, aggregated over all rows on the executors.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for matrix in _quantised_slices(batch["embedding"], scale):
                head = matrix[:, :width]
                total[: head.shape[1], : head.shape[1]] += head.T @ head
        flat_idx = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": flat_idx, "value": total.ravel()[flat_idx]})

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    flat_idx, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    gram = np.zeros((width, width))
    gram.flat[flat_idx.to_numpy()] = np.nan_to_num(values.to_numpy())
    directions, eigenvalues, _ = np.linalg.svd(
        gram / gram.max(initial=1), hermitian=True
    )
    return directions[
        :, : np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum()) + 1
    ]


class InnerProductIndex:
    """A reusable search index over (vec_id, embedding) rows, sorted by norm.

    Each component x is quantised to floor(`scale` * x), so scores and ties do not depend on summation order. Shorter
    vectors are zero-padded, and empty vectors score 0. Rows with a null id, vector or component, or a non-finite norm,
    are dropped. Duplicate rows are kept, and other columns are ignored.

    Each shard and each query block has at most `shard_cells` components, so task memory is bounded however many vectors
    are similar. Results do not depend on `shard_cells` or on `energy`, which sets the number of sketch dimensions.
    """

    def __init__(
        self,
        df: DataFrame,
        scale: float = 256,
        energy: float = 0.9,
        shard_cells: int = 1 << 20,
    ) -> None:
        self._scale = scale
        valid_df, metrics = materialize_with_metrics(
            _filter_valid_vectors(df, scale),
            width=F.max(F.size("embedding")),
            n=F.count("*"),
        )
        self._shard_cells = shard_cells
        width = metrics["width"] or 1
        self._basis = leading_directions(
            valid_df, min(width, _ROTATED_COMPONENTS), scale, energy
        )
        self._vectors = (
            self._in_blocks(valid_df, width)
            .withColumnRenamed("block", "shard")
            .drop("number")
        )
        self._n_shards = -(-metrics["n"] // max(shard_cells // width, 1))
        self._shards = materialize(
            self._vectors.groupBy("shard").agg(F.max("length").alias("longest"))
        )

    def _in_blocks(self, valid_df: DataFrame, width: int) -> DataFrame:
        """Add a row `number` by descending norm and the corresponding `block` id. The input must be materialized."""
        with_ids = valid_df.withColumn("row_id", F.monotonically_increasing_id())
        numbered = with_prefix_sum(
            with_ids,
            [F.desc("length"), F.col("vec_id"), F.col("row_id")],
            F.lit(1),
            "number",
        )
        block = F.call_function(
            "div", "number", F.lit(max(self._shard_cells // width, 1))
        )
        return numbered.drop("row_id").withColumn("block", block)

    def _best_in_shards(self, probes: DataFrame, k: int, skip_own: bool) -> DataFrame:
        """Return the top `k` (number, query_id, vec_id, score) rows in each probe's `shard` that reach its `floor`."""
        basis, scale = self._basis, self._scale

        def to_vectors(table: pa.Table) -> Vectors:
            return Vectors.of(
                table["vec_id"].to_numpy(), _quantise(table["embedding"], scale), basis
            )

        def search(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
            shard, results = to_vectors(shard_table), []
            shard = shard.take(np.lexsort((shard.ids, -shard.length)))
            for start in range(0, len(query_table), _STEP_CELLS // _STEP_VECTORS):
                batch = query_table.slice(start, _STEP_CELLS // _STEP_VECTORS)
                min_scores = batch["floor"].fill_null(_LONG.min).to_numpy()
                query, vec_id, score = search_shard(
                    to_vectors(batch), min_scores, shard, k, skip_own
                )
                columns = [
                    batch["number"].take(query),
                    batch["vec_id"].take(query),
                    vec_id,
                    score,
                ]
                results.append(
                    pa.table(columns, ["number", "query_id", "vec_id", "score"])
                )
            return pa.concat_tables(results)

        probe_keys = materialize(probes.select("shard", "block").distinct())
        cogrouped = cogroup_by_keys(
            probes,
            skew_aware_join(self._vectors.drop("length"), probe_keys, "shard"),
            "shard",
            "block",
        )
        return cogrouped.applyInArrow(
            search, "number long, query_id long, vec_id long, score long"
        )

    def search(self, queries: DataFrame, k: int, skip_own: bool = False) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's top `k` matches, or all matches if there are fewer.

        Queries are (vec_id, embedding) rows, validated and quantised like the indexed rows. Duplicate queries each get
        their own results. Ties go to the smaller id. `skip_own` excludes rows with the query's id. Scores that overflow
        64 bits are clamped to the long range.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        valid_df, metrics = materialize_with_metrics(
            _filter_valid_vectors(queries, self._scale),
            width=F.max(F.size("embedding")),
        )
        query_blocks = self._in_blocks(valid_df, metrics["width"] or 1)
        initial_probes = query_blocks.withColumns(
            {"shard": F.lit(0).cast("long"), "floor": F.lit(None).cast("long")}
        )
        candidates = self._best_in_shards(initial_probes, k, skip_own)
        if self._n_shards > 1:
            candidates = materialize(candidates)
            min_scores = candidates.groupBy("number").agg(
                F.when(F.count("*") == k, F.min("score")).alias("floor")
            )
            remaining_shards = F.explode(
                F.sequence(F.lit(1).cast("long"), F.lit(self._n_shards - 1))
            )
            can_improve = F.isnull("floor") | (
                F.col("length") * F.col("longest") * (1 + _BOUND_TOLERANCE)
                >= F.col("floor")
            )
            probes = materialize(
                query_blocks.join(min_scores, "number", "left")
            ).withColumn("shard", remaining_shards)
            probes = skew_aware_join(probes, self._shards, "shard", "semi", can_improve)
            candidates = candidates.union(self._best_in_shards(probes, k, skip_own))
        rank = F.row_number().over(
            Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return InnerProductIndex(embeddings).search(
        embeddings.where(F.col("vec_id") % 50 == 0), k=5, skip_own=True
    )
