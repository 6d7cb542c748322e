"""Mix corpus sources to target weights by upsampling and downsampling documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.functions import evaluate_once
from gazetile.operators.sequences import with_prefix_sum
from gazetile.operators.skew import skew_aware_join
from gazetile.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A document is large if it has over 1 / _PARTS of its source's words, so a source has fewer than _PARTS large documents.
_PARTS = 1000

Weights = Sequence[float] | Mapping[str | None, float]


def compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, total_share: float, max_rate: float
) -> DataFrame:
    """Aggregate (source, size) rows into one row per source with its `source_size` and `target` size."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = doc_sizes.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        sources = sources.join(
            weight_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        ).fillna({"weight": 0.0})
    else:
        sources = with_prefix_sum(
            sources, [F.asc_nulls_last("source")], F.lit(1), "rank"
        )
        weight_index = (F.col("rank") % len(weights)).cast("int")
        sources = sources.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        )
    sources = materialize(sources.select("source", "source_size", "weight"))

    # Water-filling allocation: sources that would exceed their cap are fixed at it, and the remaining budget is
    # redistributed among the others. This raises `size_per_weight`, so repeat until no more sources reach their cap.
    weight = F.col("weight")
    cap = F.col("source_size") * max_rate
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            (
                F.sum("source_size") * total_share
                - F.sum(F.when(is_capped, cap).otherwise(0.0))
            ).alias("rest"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_capped <= n_capped or not stats.open_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * size_per_weight, cap).alias("target"),
            )
        size_per_weight = stats.rest / stats.open_weight
        n_capped = stats.n_capped


def _hash_to_unit_interval(*cols: Column) -> Column:
    """Hash the given columns to a number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def mix_sources(
    documents: DataFrame,
    weights: Weights = (3, 1, 2),
    total_share: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample documents so that each source contributes according to its weight.

    A budget of `total_share` times the corpus word count is split by weight, with each source capped at `max_rate`
    times its own word count. `weights` is either a mapping by source (unlisted sources get 0) or a sequence assigned
    round-robin to sources in code point order. With rate = target / source_size, each document is emitted floor(rate)
    times, plus once more if a hash of its ID and `seed`, scaled to [0, 1), is below the rate's fractional part. Results
    are therefore deterministic across reruns and task retries.

    Independent sampling can miss the target widely when a few large documents dominate a source, so their draws are
    stratified: starting from a hash of the source and `seed`, each draw in size order is the previous one plus the
    fractional part, modulo 1. Each draw is still uniform, and their total error is less than the largest document's size.

    Adds or replaces the columns `size` (word count), `source_size`, `target`, `n_copies` and `copy` (1-based). With
    `keep_unused`, an unsampled document appears once with copy 0. Null text has size 0, and a source with no words
    contributes nothing. A null source is treated as a separate source and sorts last. Duplicate rows are each counted
    and get the same number of copies. Rows with a null ID are sampled by a hash of their text.
    """
    sized_docs = documents.withColumn(
        "size",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
    )
    sample_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    ).alias("lot")
    sizes = materialize(sized_docs.select("source", "size", sample_hash))

    # Wrap the join key in a struct so that a null source still matches its target.
    join_key = F.struct("source").alias("key")
    targets = materialize(
        compute_source_targets(sizes, weights, total_share, max_rate).select(
            join_key, "source_size", "target"
        )
    )
    is_large = F.col("size") * _PARTS > F.col("source_size")
    sort_key = F.struct("size", "lot")
    large_docs = skew_aware_join(
        sizes.select(join_key, "size", "lot"), targets, "key"
    ).where(is_large)
    large_docs_by_source = large_docs.groupBy("key").agg(
        F.sort_array(F.collect_set(sort_key)).alias("large")
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    stratified_draw = (
        _hash_to_unit_interval(F.lit(seed), F.col("key"))
        + F.array_position("large", sort_key) * fraction
    ) % 1
    draw = F.when(is_large, stratified_draw).otherwise(
        _hash_to_unit_interval(F.col("lot"))
    )
    keyed_docs = sized_docs.select(
        join_key, "size", sample_hash, F.struct("*").alias("document")
    )
    sampling_plan = skew_aware_join(
        keyed_docs,
        materialize(targets.join(large_docs_by_source, "key", "left")),
        "key",
    )
    sampling_plan = sampling_plan.withColumn(
        "n_copies", evaluate_once(F.floor(rate) + (draw < fraction).cast("long"))
    )
    if not keep_unused:
        sampling_plan = sampling_plan.where(F.col("n_copies") > 0)

    added_cols = ("source_size", "target", "n_copies")
    copy_number = F.explode(
        F.sequence(F.least("n_copies", F.lit(1)), "n_copies")
    ).alias("copy")
    doc_cols = [
        F.col("document")[name].alias(name)
        for name in sized_docs.columns
        if name.lower() not in (*added_cols, "copy")
    ]
    return sampling_plan.select(*doc_cols, *added_cols, copy_number)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to 150% of its word count with weights 3, 1, 2, and report words contributed per document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", "text"
    )
    last_copies = mix_sources(documents, keep_unused=True).where(
        F.col("copy") == F.col("n_copies")
    )
    return last_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copy")).alias("taken"),
    )
