"""Graph traversal and connected components, in a number of iterations logarithmic in the graph depth."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetile.operators.skew import skew_aware_join, estimate_row_bytes
from gazetile.session import materialize, materialize_with_metrics

_BATCHES_PER_MERGE = 100
_NODES_PER_MERGE = 100_000


def _run_pointer_doubling(
    chains: DataFrame, extend: Callable[[DataFrame], DataFrame], stop_when_stuck: bool
) -> DataFrame:
    """Run pointer doubling on rows with `id` and `next`, extending each unresolved chain by its target row `ahead`."""
    prev_n_unresolved = None
    is_unresolved = F.col("next").isNotNull()
    while True:
        chains, metrics = materialize_with_metrics(
            chains, open=F.count("next"), bytes=F.sum(estimate_row_bytes(chains))
        )
        if not metrics["open"] or (
            stop_when_stuck and metrics["open"] == prev_n_unresolved
        ):
            return chains
        prev_n_unresolved = metrics["open"]
        successors = chains.select(
            F.col("id").alias("next"), F.struct("*").alias("ahead")
        )
        joined = skew_aware_join(
            chains.where(is_unresolved),
            successors,
            "next",
            "left",
            other_bytes=metrics["bytes"],
        )
        chains = (
            chains.where(~is_unresolved).unionByName(extend(joined)).repartition("id")
        )


def resolve_lineages(links: DataFrame) -> DataFrame:
    """Traverse (id, parent_id) links upward and return id, `lineage` (ancestor ids, nearest first) and status.

    The status is rooted if the chain ends without a parent, dangling if a parent is unknown, and cycle if it loops.
    """

    def extend(joined: DataFrame) -> DataFrame:
        path = F.concat("lineage", F.array("next"), "ahead.lineage")
        ancestors = F.array_except(path, F.array("id"))
        has_cycle = F.size(ancestors) < F.size(path)
        return joined.select(
            "id",
            F.coalesce(ancestors, "lineage").alias("lineage"),
            F.when(~has_cycle, F.col("ahead.next")).alias("next"),
            F.when(F.isnull("ahead"), "dangling")
            .when(has_cycle, "cycle")
            .otherwise(F.col("ahead.status"))
            .alias("status"),
        )

    chains = links.select(
        "id",
        F.array().cast("array<long>").alias("lineage"),
        F.col("parent_id").alias("next"),
        F.lit("rooted").alias("status"),
    )
    return _run_pointer_doubling(chains, extend, stop_when_stuck=False).drop("next")


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow (id, next) links to the first id with a null next or no row, and return id, end_id and hops.

    end_id and hops are null for cyclic chains. Unlike in `resolve_lineages`, row size is independent of chain length.
    """

    def extend(joined: DataFrame) -> DataFrame:
        hops = F.col("hops") + 1 + F.zeroifnull("ahead.hops")
        return joined.select(
            "id",
            "ahead.next",
            F.coalesce("ahead.end_id", "next").alias("end_id"),
            hops.alias("hops"),
        )

    # Each iteration resolves at least the acyclic chain nearest its end. Once progress stops, only cyclic chains remain.
    chains = links.select(
        "id", "next", F.col("id").alias("end_id"), F.lit(0).cast("long").alias("hops")
    )
    chains = _run_pointer_doubling(chains, extend, stop_when_stuck=True)
    return chains.select(
        "id",
        *(
            F.when(F.isnull("next"), F.col(name)).alias(name)
            for name in ("end_id", "hops")
        ),
    )


def _local_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on bounded chunks of edges. Each component's root is the node with the lowest seeded hash."""
    multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in chunk]
        )
        _, first_idx, inverse = np.unique(
            endpoints.view(np.uint64) * multiplier,
            return_index=True,
            return_inverse=True,
        )
        root = np.arange(len(first_idx))
        while np.ptp(edge_roots := root[inverse].reshape(2, -1), axis=0).any():
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints[first_idx], "root": endpoints[first_idx][root]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in edges (a, b). Each component is labelled with an arbitrary member.

    Each iteration contracts the components within each partition, then continues with the cross-partition edges.
    Random ranks shrink the graph by a constant fraction per iteration regardless of topology (Bögeholz et al., 2020).
    The shrinking graph is spread over fewer partitions, which further reduces the cross-partition edges.
    """
    contractions, partition_key = [], F.col("a")
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    for seed in count():
        undirected = edges.select(
            F.inline(F.array(F.struct("a", "b"), reversed_edge))
        ).withColumn("share", partition_key)
        partitioned = (
            undirected.hint("rebalance", "share")
            .drop("share")
            .sortWithinPartitions("a")
        )
        roots = materialize(
            partitioned.mapInArrow(
                partial(_local_roots, seed), "node bigint, root bigint"
            )
        )
        labels, metrics = materialize_with_metrics(
            roots.groupBy("node").agg(
                F.min("root").alias("component"), F.max("root").alias("rival")
            ),
            contested=F.count_if(F.col("component") != F.col("rival")),
        )
        contractions.append(labels.drop("rival"))
        if not metrics["contested"]:
            break
        edges = roots.join(labels, "node").select(
            F.col("root").alias("a"), F.col("component").alias("b")
        )
        edges = edges.where(F.col("a") != F.col("b")).distinct()
        partition_key = F.pmod(
            F.xxhash64("a"), F.lit(metrics["contested"] // _NODES_PER_MERGE + 1)
        )

    components = contractions.pop()
    for labels in reversed(contractions):
        merged = skew_aware_join(
            labels, components.toDF("component", "merged"), "component", "left"
        )
        components = materialize(
            merged.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return components
