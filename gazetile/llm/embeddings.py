"""Exact cosine similarity self-join of embeddings, using a dual-tree traversal of cover trees.

For unit vectors, a cosine threshold is equivalent to a maximum Euclidean distance. A cover tree nests balls whose radii
halve at each level. A pair of balls is pruned if their centres are further apart than both radii plus that maximum.

The upper levels are DataFrames: `_split_into_cells` partitions each label until every node fits in one task, and
`_find_candidate_cell_pairs` traverses node pairs with joins. Each resulting cell builds its tree once, and divides it
into a top tree (the `crown` column) and the subtrees below it (the `bough` column). Candidate cell pairs compare only
their top trees first, so a subtree's vectors are shuffled only to the pairs that could not prune it.

Pruning effectiveness depends on the data. If vectors are spread uniformly over many dimensions, each is its own
subtree, and comparing a label's top trees approaches an all-pairs comparison, though task size stays bounded.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from gazetile.kernels.arrays import enumerate_counts
from gazetile.operators.graphs import connected_components
from gazetile.operators.skew import skew_aware_join, salted_join
from gazetile.schemas import BINARY, DOUBLE, LONG, nullable_struct
from gazetile.session import materialize, materialize_with_metrics

# Bounds are padded by more than the rounding error of a distance, so borderline pairs are decided by the cosine alone.
_TOLERANCE = 1e-6
_FAN_OUT = 16
_SAMPLE_SIZE = 512
# Packs (groups of small clusters) vary in size, so they target only this fraction of a cell's capacity.
_PACK_FILL_FACTOR = 0.7
# Top trees are serialized as float16. Radii are padded by more than the combined rounding error of centre and radius.
_TOP_TREE_TOLERANCE = 4e-3
_TOP_TREE_SCHEMA = nullable_struct(n_boughs=LONG, n_levels=LONG, matrix=BINARY)


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTreeLevel(NamedTuple):
    """The nodes of one level. Node i covers the vectors `order[bounds[i]:bounds[i + 1]]`; the first is its centre."""

    bounds: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def build_cover_tree(
    vectors: np.ndarray, n_halvings: int
) -> tuple[np.ndarray, list[CoverTreeLevel]]:
    """Return an ordering of the unit vectors in which every node is contiguous, and the levels from root to leaves.

    The covering radius halves at each level. Existing centres are retained. A vector outside the new radius becomes a
    centre itself, and is assigned the uncovered vectors within its radius that have the same parent.
    """
    indices = np.arange(len(vectors))
    cosines = vectors @ vectors.T
    assignments = [np.zeros(len(vectors), int)]
    for halving in range(n_halvings):
        min_cosine = 1 - 0.5 * 0.25**halving
        parent = assignments[-1]
        centre = assignments[-1].copy()
        uncovered = cosines[indices, parent] < min_cosine
        for candidate in np.flatnonzero(uncovered):
            if uncovered[candidate]:
                neighbours = np.flatnonzero(cosines[candidate] >= min_cosine)
                neighbours = neighbours[
                    uncovered[neighbours] & (parent[neighbours] == parent[candidate])
                ]
                centre[neighbours], uncovered[neighbours] = candidate, False
        assignments.append(centre)
    assignments.append(indices)

    order = np.lexsort(assignments[::-1])
    levels = []
    for centre in (assignment[order] for assignment in assignments):
        starts = np.flatnonzero(np.diff(centre, prepend=-1))
        radii = np.maximum.reduceat(
            _cosines_to_distances(cosines[order, centre]), starts
        )
        levels.append(
            CoverTreeLevel(
                np.append(starts, len(order)), vectors[centre[starts]], radii
            )
        )
    return order, levels


def _serialize_levels(levels: list[CoverTreeLevel]) -> np.ndarray:
    """Encode levels as a vector-by-level matrix of radii, with NaN where the vector is not a centre."""
    radii = np.full((levels[0].bounds[-1], len(levels)), np.nan)
    for depth, level in enumerate(levels):
        radii[level.bounds[:-1], depth] = level.radii
    return radii


def _deserialize_levels(vectors: np.ndarray, radii: np.ndarray) -> list[CoverTreeLevel]:
    """Rebuild the levels of serialized subtrees under a single root, without recomputing distances."""
    levels = [CoverTreeLevel(np.array([0, len(vectors)]), vectors[:1], np.array([2.0]))]
    for level_radii in radii.T:
        starts = np.flatnonzero(~np.isnan(level_radii))
        levels.append(
            CoverTreeLevel(
                np.append(starts, len(vectors)), vectors[starts], level_radii[starts]
            )
        )
    return levels


def threshold_links(
    left_levels: list[CoverTreeLevel],
    right_levels: list[CoverTreeLevel],
    threshold: float,
    leaves_are_balls: bool = False,
) -> np.ndarray:
    """Return a boolean matrix, in tree order, of the leaf pairs of two trees whose cosine is at least `threshold`.

    With `leaves_are_balls`, two leaves are marked if their radii mean they could contain such a pair.
    """
    max_distance = math.sqrt(2 - 2 * threshold)
    linked = np.zeros((left_levels[0].bounds[-1], right_levels[0].bounds[-1]), bool)
    stack = [
        (0, 0, np.zeros(1, int))
    ]  # (depth, node in the left tree, candidate nodes in the right tree)
    while stack:
        depth, node, candidates = stack.pop()
        left = left_levels[depth + 1]
        right = right_levels[depth + 1]
        rows = np.arange(
            *np.searchsorted(left.bounds, left_levels[depth].bounds[[node, node + 1]])
        )
        starts, ends = np.searchsorted(
            right.bounds, right_levels[depth].bounds[[candidates, candidates + 1]]
        )
        candidate, child = enumerate_counts(ends - starts)
        columns = starts[candidate] + child

        cosines = left.centres[rows] @ right.centres[columns].T
        pruning_bound = (
            max_distance + _TOLERANCE + left.radii[rows, None] + right.radii[columns]
        )
        row, column = np.nonzero(cosines >= 1 - pruning_bound**2 / 2)
        a, b, cosines = rows[row], columns[column], cosines[row, column]

        # After pruning, pairs of single vectors are decided by their cosine, and balls entirely within the maximum
        # distance of each other link all their members. The remaining pairs are expanded at the next level.
        singletons = (left.bounds[a + 1] - left.bounds[a] == 1) & (
            right.bounds[b + 1] - right.bounds[b] == 1
        )
        linked[left.bounds[a[singletons]], right.bounds[b[singletons]]] = (
            leaves_are_balls | (cosines[singletons] >= threshold)
        )
        all_match = ~singletons & (
            _cosines_to_distances(cosines) + left.radii[a] + right.radii[b]
            <= max_distance - _TOLERANCE
        )
        for i, j in zip(a[all_match], b[all_match]):
            linked[
                left.bounds[i] : left.bounds[i + 1],
                right.bounds[j] : right.bounds[j + 1],
            ] = True
        nodes, offsets = np.unique(a[~singletons & ~all_match], return_index=True)
        stack += [
            (depth + 1, *pair)
            for pair in zip(nodes, np.split(b[~singletons & ~all_match], offsets[1:]))
        ]
    return linked


def _stack_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    """Normalize embeddings to float64 unit vectors. They are shuffled in their original, smaller type with a norm."""
    return _stack_lists(rows["embedding"]) / rows["norm"].to_numpy()[:, None]


def _euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(
        F.aggregate(
            F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )


def _choose_centres(sample: pa.Table, cell_size: int) -> pa.Table:
    """Choose child centres by greedily covering a node's sample with balls of half the sample's radius.

    The first `n_dense` balls each cover a minimum fraction of the sample. The other centres group the remaining small
    clusters into packs, with the number of packs chosen so that each roughly fills a cell.
    """
    vectors = _to_unit_vectors(sample.sort_by("lot"))
    distances = _cosines_to_distances(vectors @ vectors.T)
    radius = distances.max(axis=1).min() / 2
    covers = distances <= radius
    uncovered = np.full(len(vectors), radius > _TOLERANCE)
    chosen = []
    while len(chosen) < _FAN_OUT and (
        gains := covers[:, uncovered].sum(axis=1)
    ).max() >= max(len(vectors) / 32, 2):
        chosen.append(gains.argmax())
        uncovered &= ~covers[chosen[-1]]
    n_dense = len(chosen)
    n_packs = min(
        math.ceil(
            uncovered.mean()
            * sample["size"][0].as_py()
            / (_PACK_FILL_FACTOR * cell_size)
        ),
        _FAN_OUT,
    )
    while len(chosen) < n_dense + n_packs and uncovered.any():
        chosen.append(uncovered.argmax())
        uncovered &= ~covers[chosen[-1]]
    centres = pa.array([vectors[chosen].tolist()], pa.list_(pa.list_(pa.float64())))
    return pa.table(
        {
            "node": sample["node"][:1],
            "child_radius": [radius],
            "n_dense": [n_dense],
            "centres": centres,
        }
    )


def _split_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Partition points into cells. Return the points with their cell's `node`, and each level's nodes, roots first.

    Each point of an oversized node is assigned to the nearest child centre that either covers it or belongs to a pack,
    so small clusters stay together and dense children keep their halved radius. Only points that no centre can
    separate, such as multiples of one vector, are hash-partitioned across children that reuse the parent's centre.
    Sampling is only used to choose centres: each node's radius is computed over all its points.
    """
    # There is one root per label and vector dimension, covering the unit ball around the origin.
    origin = F.array_repeat(F.lit(0.0), F.col("dimensions"))
    points = points.withColumns({"node": F.col("root"), "distance": F.lit(1.0)})
    nodes = points.groupBy("node").agg(
        F.count("*").alias("size"), F.max(F.size("embedding")).alias("dimensions")
    )
    nodes = nodes.select(
        "node", "size", F.lit(1.0).alias("radius"), origin.alias("centre")
    )

    cells, levels = None, []
    while True:
        nodes, metrics = materialize_with_metrics(nodes, largest=F.max("size"))
        levels.append(nodes)
        is_last_level = (metrics["largest"] or 0) <= cell_size
        sized_points = (
            points
            if is_last_level
            else skew_aware_join(points, nodes.select("node", "size"), "node")
        )
        leaf_points = (
            sized_points
            if is_last_level
            else sized_points.where(F.col("size") <= cell_size)
        )
        leaf_points = leaf_points.select("node", "point", "weight", "embedding", "norm")
        cells = leaf_points if cells is None else cells.union(leaf_points)
        if is_last_level:
            return cells, levels

        points_to_split = sized_points.where(F.col("size") > cell_size)
        point_hash = F.xxhash64("point", F.lit(len(levels)))
        sample = points_to_split.where(
            F.pmod(point_hash, F.col("size")) < _SAMPLE_SIZE
        ).withColumn("lot", point_hash)
        samples_by_node = sample.select(
            "node", "size", "lot", "embedding", "norm"
        ).groupBy("node")
        schema = "node string, child_radius double, n_dense long, centres array<array<double>>"
        child_centres = materialize(
            samples_by_node.applyInArrow(
                lambda rows: _choose_centres(rows, cell_size), schema
            )
        )

        unit_vector = F.transform(
            "embedding", lambda x: x.cast("double") / F.col("norm")
        )
        centre_distances = F.transform(
            "centres",
            lambda centre, i: F.struct(
                _euclidean_distance(unit_vector, centre).alias("distance"),
                i.alias("at"),
            ),
        )
        eligible_centres = F.filter(
            centre_distances,
            lambda x: (x.distance <= F.col("child_radius"))
            | (x.at >= F.col("n_dense")),
        )
        n_buckets = F.least(F.ceil(F.col("size") * 1.1 / cell_size), F.lit(_FAN_OUT))
        bucket = F.when(F.size("centres") > 0, 0).otherwise(
            F.pmod(F.xxhash64(point_hash), n_buckets)
        )
        child = F.coalesce("nearest.at", 2 * _FAN_OUT + bucket).cast("int")
        points = materialize(
            skew_aware_join(points_to_split, child_centres, "node", "left")
            .withColumn("nearest", F.array_min(eligible_centres))
            .select(
                "point",
                "weight",
                "embedding",
                "norm",
                F.col("node").alias("parent"),
                child.alias("child"),
                F.concat_ws("/", "node", child).alias("node"),
                F.coalesce("nearest.distance", "distance").alias("distance"),
            )
        )
        parents = nodes.join(child_centres, "node", "left").select(
            F.col("node").alias("parent"), "centre", "centres"
        )
        nodes = (
            points.groupBy("node", "parent", "child")
            .agg(F.count("*").alias("size"), F.max("distance").alias("radius"))
            .join(parents, "parent")
            .select(
                "node",
                "parent",
                "size",
                "radius",
                F.coalesce(F.get("centres", "child"), "centre").alias("centre"),
            )
        )


def _find_candidate_cell_pairs(levels: list[DataFrame], threshold: float) -> DataFrame:
    """Return the distinct cell pairs (a, b) that the covering radii cannot prune. Pairs never span labels."""
    ball = F.struct("node", "radius", "centre")
    a, b = F.col("a"), F.col("b")
    pairs = levels[0].select(ball.alias("a"), ball.alias("b"))
    for nodes in levels[1:]:
        pairs = pairs.withColumn("same_parent", a.node == b.node)
        for side in "ab":
            # A node without children is already a cell, so it is carried down to the next level unchanged.
            children = nodes.select("parent", ball.alias("child"))
            pairs = pairs.join(children, F.col(side).node == F.col("parent"), "left")
            pairs = pairs.withColumn(side, F.coalesce("child", side)).drop(
                "parent", "child"
            )
        pruning_bound = math.sqrt(2 - 2 * threshold) + _TOLERANCE + a.radius + b.radius
        pairs = pairs.where(
            (~F.col("same_parent") | (a.node <= b.node))
            & (_euclidean_distance(a.centre, b.centre) <= pruning_bound)
        )
    return pairs.select(a.node.alias("a"), b.node.alias("b"))


def _build_cell_tree(cell: pa.Table, threshold: float) -> pa.Table:
    """Build a cell's cover tree, adding each point's `position`, subtree index (`bough`) and `radii` in that subtree.

    The first row holds the top tree (`crown`), which ends at the level whose radius is about the maximum distance. It
    is stored as a matrix with one row per subtree: the centre, followed by its radius at each level of the top tree.
    """
    n_halvings = math.ceil(math.log2(4 / max(math.sqrt(2 - 2 * threshold), 0.01)))
    order, levels = build_cover_tree(_to_unit_vectors(cell), n_halvings)
    depth = max(n_halvings - 2, 1)
    positions = np.arange(len(cell))
    subtrees = levels[depth]
    subtree_radii = _serialize_levels(levels[depth:])
    top_radii = (
        _serialize_levels(levels[1 : depth + 1])[subtrees.bounds[:-1]]
        + _TOP_TREE_TOLERANCE
    )
    matrix = np.hstack([subtrees.centres, top_radii]).astype("<f2")
    top_tree = {"n_boughs": len(matrix), "n_levels": depth, "matrix": matrix.tobytes()}
    return (
        cell.take(order)
        .append_column("position", pa.array(positions))
        .append_column(
            "bough",
            pa.array(np.searchsorted(subtrees.bounds, positions, side="right") - 1),
        )
        .append_column("radii", pa.array(subtree_radii.tolist()))
        .append_column(
            "crown",
            pa.array(
                [top_tree] + [None] * (len(cell) - 1), to_arrow_type(_TOP_TREE_SCHEMA)
            ),
        )
    )


def _deserialize_top_tree(
    n_boughs: int, n_levels: int, matrix: bytes
) -> list[CoverTreeLevel]:
    centres, radii = np.hsplit(
        np.frombuffer(matrix, "<f2").astype(float).reshape(n_boughs, -1), [-n_levels]
    )
    return _deserialize_levels(
        centres / np.linalg.norm(centres, axis=1, keepdims=True), radii
    )


def _find_candidate_subtrees(cells: pa.Table, threshold: float) -> pa.Table:
    """Return rows (a, b, node, bough) for subtrees that may match the other cell. A self-pair keeps all subtrees."""
    top_trees = cells["crown"].to_pylist()
    if len(top_trees) == 1:
        candidates = [np.arange(top_trees[0]["n_boughs"])]
    else:
        may_match = threshold_links(
            *(_deserialize_top_tree(**tree) for tree in top_trees),
            threshold,
            leaves_are_balls=True,
        )
        candidates = [np.flatnonzero(may_match.any(axis)) for axis in (1, 0)]
    cell_indices = np.repeat(np.arange(len(candidates)), list(map(len, candidates)))
    return (
        cells.select(["a", "b", "node"])
        .take(cell_indices)
        .append_column("bough", pa.array(np.concatenate(candidates)))
    )


def _meetings(cells: DataFrame, pairs: DataFrame, threshold: float) -> GroupedData:
    """Group points by cell pair (a, b), keeping only the subtrees that comparing the top trees cannot prune."""
    schema = StructType(
        [
            *cells.schema,
            *nullable_struct(
                position=LONG,
                bough=LONG,
                radii=ArrayType(DOUBLE),
                crown=_TOP_TREE_SCHEMA,
            ),
        ]
    )
    trees = materialize(
        cells.groupBy("node").applyInArrow(
            lambda cell: _build_cell_tree(cell, threshold), schema
        )
    )
    pair_nodes = pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("a", "b")))
    )
    top_trees = (
        trees.where(F.col("position") == 0)
        .select("node", "crown")
        .join(pair_nodes, "node")
        .groupBy("a", "b")
    )
    schema = "a string, b string, node string, bough long"
    candidates = top_trees.applyInArrow(
        lambda cell_pair: _find_candidate_subtrees(cell_pair, threshold), schema
    )
    return (
        trees.drop("crown")
        .join(candidates.hint("merge"), ["node", "bough"])
        .groupBy("a", "b")
    )


def _group_by_cell_pair(
    embeddings: DataFrame, threshold: float, cell_size: int
) -> tuple[DataFrame, GroupedData]:
    """Return rows (vec_id, point, weight) for the valid vectors, and the points grouped by candidate cell pair.

    Identical vectors within a label are deduplicated into one point, keyed by their minimum id; `weight` counts them.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine.")
    squared_norm = F.aggregate(
        F.col("row.embedding").cast("array<double>"),
        F.lit(0.0),
        lambda acc, x: acc + x * x,
    )
    root = F.concat_ws(":", F.hex(F.col("label").cast("string")), F.size("embedding"))
    fingerprint = F.struct(
        F.xxhash64("root", "embedding").alias("high"),
        F.xxhash64("embedding", "root").alias("low"),
    )
    vectors = materialize(
        embeddings.where(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.struct("label", "embedding")).alias("row"))
        .select(
            "vec_id", "row.label", "row.embedding", F.sqrt(squared_norm).alias("norm")
        )
        # A null component makes the norm null, and Spark sorts NaN above infinity.
        .where(
            F.col("label").isNotNull()
            & (F.col("norm") > 0)
            & (F.col("norm") < math.inf)
        )
        .withColumn("root", root)
        .withColumn("fingerprint", fingerprint)
    )
    duplicate_groups = vectors.groupBy("fingerprint", "root", "embedding", "norm")
    points = materialize(
        duplicate_groups.agg(
            F.min("vec_id").alias("point"), F.count("*").alias("weight")
        )
    )
    members = salted_join(
        vectors.select("vec_id", "fingerprint"),
        points.select("fingerprint", "point", "weight"),
        "fingerprint",
    )

    cells, levels = _split_into_cells(points, cell_size)
    return members.drop("fingerprint"), _meetings(
        cells, _find_candidate_cell_pairs(levels, threshold), threshold
    )


def _compare_cells(
    rows: pa.Table, threshold: float
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return the points of both cells and their adjacency matrix. For a self-pair, each link is marked only once."""
    rows = rows.sort_by("position")
    is_left = pc.equal(rows["node"], rows["a"])
    left = rows.filter(is_left)
    right = rows.filter(pc.invert(is_left))
    trees = [
        _deserialize_levels(_to_unit_vectors(side), _stack_lists(side["radii"]))
        for side in (left, right)
        if len(side)
    ]
    linked = threshold_links(trees[0], trees[-1], threshold)
    return (left, right, linked) if len(right) else (left, left, np.triu(linked, 1))


def _list_links(rows: pa.Table, threshold: float) -> pa.Table:
    left, right, linked = _compare_cells(rows, threshold)
    row, column = np.nonzero(linked)
    a = left["point"].to_numpy()[row]
    b = right["point"].to_numpy()[column]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _summarise_links(rows: pa.Table, threshold: float) -> pa.Table:
    """Return one row per linked point and side, with its weighted degree and component root within this cell pair.

    These rows preserve the connectivity of the full edge list without growing quadratically with cluster size.
    """
    left, right, linked = _compare_cells(rows, threshold)
    row, column = np.nonzero(linked)
    column += len(left)
    points, weights = (
        np.concatenate([left[name].to_numpy(), right[name].to_numpy()])
        for name in ("point", "weight")
    )
    n_links = np.bincount(row, weights[column], len(points)) + np.bincount(
        column, weights[row], len(points)
    )

    root = np.arange(len(points))
    while (unmerged := root[row] != root[column]).any():
        row, column = row[unmerged], column[unmerged]
        np.minimum.at(
            root,
            np.maximum(root[row], root[column]),
            np.minimum(root[row], root[column]),
        )
        while (root[root] != root).any():
            root = root[root]
    summary = pa.table(
        {
            "point": points,
            "n_links": n_links.astype(np.int64),
            "connected_to": points[root],
        }
    )
    return summary.filter(n_links > 0)


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = 0.98, cell_size: int = 2048
) -> tuple[DataFrame, DataFrame]:
    """Return all linked point pairs (a, b) with a < b, and rows (vec_id, point) mapping each vector to its point.

    Identical vectors within a label share one point and are all linked to each other. Linking rules and edge cases
    are the same as in `group_similar_embeddings`, which is cheaper when only the groups are needed.
    """
    members, cell_pairs = _group_by_cell_pair(embeddings, threshold, cell_size)
    pairs = cell_pairs.applyInArrow(
        lambda rows: _list_links(rows, threshold), "a long, b long"
    )
    return pairs, members.select("vec_id", "point")


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, cell_size: int = 2048
) -> DataFrame:
    """Cluster rows (vec_id, label, embedding) by linking those with the same label and cosine >= `threshold`.

    Each row gets `vec_id`, `n_links` (its direct neighbour count), `component_id` (the minimum id in its connected
    component) and `kept` (whether that id is its own). `cell_size` bounds task size and does not affect the result.

    A row has no links if its id, label or vector is null, or the vector is empty, zero, or has a null or non-finite
    element or norm. Vectors of different dimensions are never linked. A row with a null id is kept, with a null
    component. Rows sharing an id all get the result of their maximum (label, embedding). Other columns are ignored.
    """
    members, cell_pairs = _group_by_cell_pair(embeddings, threshold, cell_size)
    schema = "point long, n_links long, connected_to long"
    summaries = materialize(
        cell_pairs.applyInArrow(lambda rows: _summarise_links(rows, threshold), schema)
    )
    link_counts = summaries.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        summaries.select(F.col("point").alias("a"), F.col("connected_to").alias("b"))
    )
    component_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    linked = (
        salted_join(components, component_ids, "component")
        .withColumnRenamed("node", "point")
        .join(link_counts, "point")
    )

    results = salted_join(members, linked, "point", "left")
    component_id = F.coalesce("component_id", "point", "vec_id")
    return (
        embeddings.select("vec_id")
        .join(results, "vec_id", "left")
        .select(
            "vec_id",
            (F.zeroifnull("n_links") + F.zeroifnull(F.col("weight") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings (cosine >= 0.98) within each label, and mark one per group to keep."""
    return group_similar_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
