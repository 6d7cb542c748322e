"""Merkle manifest for a corpus: a single root digest over all documents, with a short inclusion proof for each.

Each language has a binary hash tree whose leaves are its documents, and the roots of those trees are the leaves of a
top-level tree. A parent is the SHA-256 of its children's hex digests. The last parent in a level may have only one child.

Each tree is stored as an append-only log of nodes in completion order, i.e. postorder. A node's position is determined
by the sizes of the preceding subtrees, so tasks can write aligned blocks of the log without coordination, and the
sibling positions for a proof can be computed directly.

    FOLDER/leaves    doc_id, leaf, and the leaf's location: tree, n_leaves, index
    FOLDER/log       tree, position, nodes: runs of consecutive 32-byte digests, with one subfolder per build tier
    FOLDER/trees     tree, lang, n_leaves, subroot, root; written last, so its presence marks the manifest as complete
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gazetile.operators.sequences import with_prefix_sum
from gazetile.operators.skew import skew_aware_join, cogroup_by_keys, salted_join
from gazetile.schemas import BINARY, LONG, STRING, nullable_struct
from gazetile.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_BYTES = 32
_TOP_TREE_ID = -1
# `level` and `index` refer to the first node in the run.
_RUN_SCHEMA = nullable_struct(
    tree=LONG, n_leaves=LONG, level=LONG, index=LONG, position=LONG, nodes=BINARY
)
# Sibling digests prepended and appended to a node when hashing its parent. At least one of the two is empty.
_PROOF_SCHEMA = ArrayType(nullable_struct(left=STRING, right=STRING))


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row. Each field is encoded as its UTF-8 length, `:` and its text, or as `-` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof, so a row can be verified against a known root without the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def postorder_position(level, index, n_leaves):
    """Return a node's position in its tree's postorder log. Accepts scalars or NumPy arrays.

    The m leaves preceding the node's last leaf form one perfect subtree per set bit of m, totaling 2m - popcount(m)
    nodes. They are followed by that last leaf and its ancestors.
    """
    last_leaf = np.minimum((index + 1) << level, n_leaves) - 1
    return 2 * last_leaf - np.bitwise_count(last_leaf) + level


def _postorder_position_column(level: Column, index: Column) -> Column:
    """Return `postorder_position` as a Spark column expression."""
    last_leaf = F.least(F.call_function("shiftleft", index + 1, level), "n_leaves") - 1
    return 2 * last_leaf - F.bit_count(last_leaf) + level


def _tree_height() -> Column:
    return F.when(
        F.col("n_leaves") > 1, F.length(F.bin(F.col("n_leaves") - 1))
    ).otherwise(0)


def _iter_completed_nodes(
    digests: list[str], start: int, base_level: int, top_level: int
) -> Iterator[tuple[int, int, str]]:
    """Yield (level, index, digest) in postorder for each node at `base_level` and the ancestors it completes."""
    stack = []
    for base_index, digest in enumerate(digests, start):
        level = base_level
        index = base_index
        is_last = base_index == start + len(digests) - 1
        yield level, index, digest
        while level < top_level and (index % 2 or is_last):
            children = stack.pop() + digest if index % 2 else digest
            level = level + 1
            index = index // 2
            digest = hashlib.sha256(children.encode()).hexdigest()
            yield level, index, digest
        stack.append(digest)


def _build_tier(nodes: DataFrame, base_level: int, block_levels: int) -> DataFrame:
    """Build log runs for the next `block_levels` levels from nodes (tree, n_leaves, index, digest) at `base_level`.

    All nodes below the root of a leaf block are packed into one run. Each higher node is stored as its own run.
    """

    def build_block_runs(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree, n_leaves, start = (
            block[name][0].as_py() for name in ("tree", "n_leaves", "index")
        )
        top_level = min(base_level + block_levels, (n_leaves - 1).bit_length())
        *descendants, block_root = _iter_completed_nodes(
            block["digest"].to_pylist(), start, base_level, top_level
        )
        if base_level > 0:
            descendants = [node for node in descendants if node[0] > base_level]
        elif descendants:
            descendants = [(0, start, "".join(digest for _, _, digest in descendants))]
        runs = [
            (
                tree,
                n_leaves,
                level,
                index,
                int(postorder_position(level, index, n_leaves)),
                bytes.fromhex(digests),
            )
            for level, index, digests in (*descendants, block_root)
        ]
        return pa.table(list(map(list, zip(*runs))), _RUN_SCHEMA.names)

    blocks = nodes.withColumn("block", F.shiftright("index", block_levels))
    return blocks.groupBy("tree", "block").applyInArrow(build_block_runs, _RUN_SCHEMA)


def _write_trees(
    nodes: DataFrame, max_leaves: int, block_levels: int, path: str
) -> DataFrame:
    """Write the tree logs for the given leaves (tree, n_leaves, index, digest) and return the roots (tree, digest)."""
    reader = nodes.sparkSession.read.schema(_RUN_SCHEMA)
    digest = F.lower(F.hex("nodes")).alias("digest")
    base_levels = range(0, max((max_leaves - 1).bit_length(), 1), block_levels)
    for base_level in base_levels:
        _build_tier(nodes, base_level, block_levels).write.parquet(
            f"{path}-{base_level}"
        )
        block_roots = reader.parquet(f"{path}-{base_level}").where(
            F.col("level") == base_level + block_levels
        )
        nodes = block_roots.where(F.col("level") < _tree_height()).select(
            "tree", "n_leaves", "index", digest
        )
    runs = reader.parquet(*(f"{path}-{base_level}" for base_level in base_levels))
    return runs.where(F.col("level") == _tree_height()).select("tree", digest)


def write_manifest(
    documents: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    block_levels: int = 12,
) -> Manifest:
    """Write a manifest of the documents' `fields` to a new folder. Text is read once, and only digests are shuffled.

    Leaves are ordered by `doc_id` within each `lang`, and trees by the bytes of `lang`. Nulls sort first in both, and
    ties on ID are broken by digest. Every row becomes a leaf, including duplicates, and other columns are ignored. The
    root of a single-leaf tree is that leaf, and the root of an empty manifest is None. No task holds more than
    2 ** `block_levels` nodes per level, regardless of language skew.
    """
    if block_levels < 1:
        raise ValueError("block_levels must be at least 1.")
    # Wrap the join key in a struct so that a null language still matches its tree.
    hashed = documents.select(
        F.struct("lang").alias("group"), "doc_id", leaf_digest(fields).alias("leaf")
    )
    sort_cols = [F.col(name) for name in ("group.lang", "doc_id", "leaf")]
    numbered = with_prefix_sum(materialize(hashed), sort_cols, F.lit(1), "row_no")
    groups = numbered.groupBy("group").agg(
        F.min("row_no").alias("first_row"), F.count("*").alias("n_leaves")
    )
    trees = materialize(with_prefix_sum(groups, [F.col("first_row")], F.lit(1), "tree"))
    n_trees, max_leaves = trees.agg(
        F.count("*"), F.zeroifnull(F.max("n_leaves"))
    ).first()

    index = (F.col("row_no") - F.col("first_row")).alias("index")
    leaves = skew_aware_join(numbered, trees, "group").select(
        "doc_id", "leaf", "tree", "n_leaves", index
    )
    leaves.write.parquet(f"{folder}/leaves")
    leaves = documents.sparkSession.read.schema(leaves.schema).parquet(
        f"{folder}/leaves"
    )
    nodes = leaves.select("tree", "n_leaves", "index", F.col("leaf").alias("digest"))
    subroots = materialize(
        _write_trees(nodes, max_leaves, block_levels, f"{folder}/log/languages")
    )

    top_leaves = subroots.select(
        F.lit(_TOP_TREE_ID), F.lit(n_trees), "tree", "digest"
    ).toDF(*nodes.columns)
    root = _write_trees(top_leaves, n_trees, block_levels, f"{folder}/log/top").first()
    trees.join(subroots, "tree").select(
        "tree",
        "group.lang",
        "n_leaves",
        F.col("digest").alias("subroot"),
        F.lit(root and root.digest).cast("string").alias("root"),
        F.lit(n_trees).cast("long").alias("n_trees"),
        F.lit(list(fields)).alias("fields"),
        F.lit(block_levels).alias("block_levels"),
    ).write.parquet(f"{folder}/trees")
    return Manifest(documents.sparkSession, folder)


def _build_block_proofs(asked: pa.Table, block: pa.Table) -> pa.Table:
    """Add `proof` to the requested leaves of a block: siblings from its run, then the `onward` steps above its root."""
    n_leaves, start, n_levels, run = (
        block[name][0].as_py() for name in ("n_leaves", "position", "n_levels", "nodes")
    )
    digests = pa.array([*run.hex(" ", _DIGEST_BYTES).split(), ""])
    level = np.arange(n_levels)
    sibling = (asked["index"].to_numpy()[:, None] >> level) ^ 1
    offset = postorder_position(level, sibling, n_leaves) - start
    exists = sibling << level < n_leaves
    sides = (
        np.where(exists & (sibling % 2 == parity), offset, len(digests) - 1).ravel()
        for parity in (0, 1)
    )
    local_steps = pa.StructArray.from_arrays(
        [digests.take(side) for side in sides], ["left", "right"]
    )

    upper_steps = block["onward"][0].values.cast(local_steps.type)
    upper_indices = np.broadcast_to(
        len(local_steps) + np.arange(len(upper_steps)), (len(asked), len(upper_steps))
    )
    indices = np.hstack(
        [np.arange(len(local_steps)).reshape(sibling.shape), upper_indices]
    )
    steps = pa.concat_arrays([local_steps, upper_steps]).take(indices.ravel())
    return asked.append_column(
        "proof",
        pa.ListArray.from_arrays(np.arange(len(asked) + 1) * indices.shape[1], steps),
    )


class Manifest:
    """A Merkle manifest loaded from a folder. `root` is the only digest that needs to be published."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        trees = spark.read.parquet(f"{folder}/trees")
        metadata = trees.select(
            "root", "n_trees", "fields", "block_levels"
        ).first() or (None, 0, FIELDS, 1)
        self.root, self._n_trees, self.fields, self._block_levels = metadata
        self.trees = trees.select("tree", "lang", "n_leaves", "subroot")
        self.leaves = spark.read.parquet(f"{folder}/leaves")
        self.log = spark.read.schema(_RUN_SCHEMA).parquet(
            f"{folder}/log", recursiveFileLookup=True
        )

    def _steps_above(self, blocks: DataFrame) -> DataFrame:
        """Return proof `steps` from each block (tree, n_leaves, block) to its tree's root, skipping single-block trees."""
        level = F.col("level")
        is_left = F.col("sibling") % 2 == 0
        digest = F.when(
            F.call_function("shiftleft", "sibling", level) < F.col("n_leaves"),
            F.lower(F.hex("nodes")),
        )
        left, right = (
            F.coalesce(F.when(side, digest), F.lit("")) for side in (is_left, ~is_left)
        )
        step = F.struct(
            level, F.struct(left.alias("left"), right.alias("right")).alias("step")
        )
        sibling_addresses = (
            blocks.where(_tree_height() > self._block_levels)
            .withColumn(
                "level",
                F.explode(F.sequence(F.lit(self._block_levels), _tree_height() - 1)),
            )
            .withColumn(
                "sibling",
                F.call_function(
                    "shiftright", "block", level - self._block_levels
                ).bitwiseXOR(1),
            )
            .withColumn(
                "address",
                F.struct(
                    "tree",
                    _postorder_position_column(level, F.col("sibling")).alias(
                        "position"
                    ),
                ),
            )
        )
        upper_nodes = self.log.where(level > 0).select(
            F.struct("tree", "position").alias("address"), "nodes"
        )
        siblings = skew_aware_join(sibling_addresses, upper_nodes, "address", "left")
        return siblings.groupBy("tree", "block").agg(
            F.sort_array(F.collect_list(step))["step"].alias("steps")
        )

    def _with_proofs(
        self, leaves: DataFrame, tree_proofs: DataFrame | None = None
    ) -> DataFrame:
        """Add `proof` to leaves (tree, n_leaves, index, ...), appending their tree's proof from `tree_proofs` if given.

        The steps above a block are looked up once for all of its leaves, and full proofs are never shuffled.
        """
        leaves = leaves.withColumn("block", F.shiftright("index", self._block_levels))
        blocks = materialize(leaves.select("tree", "n_leaves", "block").distinct())
        blocks = blocks.join(self._steps_above(blocks), ["tree", "block"], "left")
        upper_steps = F.coalesce("steps", F.array().cast(_PROOF_SCHEMA))
        if tree_proofs is not None:
            blocks = skew_aware_join(blocks, tree_proofs, "tree")
            upper_steps = F.concat(upper_steps, "proof")
        runs = (
            blocks.withColumn(
                "position",
                _postorder_position_column(
                    F.lit(0), F.shiftleft("block", self._block_levels)
                ),
            )
            .join(
                self.log.where(F.col("level") == 0).select("tree", "position", "nodes"),
                ["tree", "position"],
            )
            .withColumns(
                {
                    "n_levels": F.least(_tree_height(), F.lit(self._block_levels)),
                    "onward": upper_steps,
                }
            )
            .select(
                "tree", "block", "n_leaves", "position", "n_levels", "nodes", "onward"
            )
        )
        cogrouped = cogroup_by_keys(leaves, runs, "tree", "block")
        return cogrouped.applyInArrow(
            _build_block_proofs,
            StructType([*leaves.schema, *nullable_struct(proof=_PROOF_SCHEMA)]),
        )

    def _proven(self, leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
        top_leaf_cols = (
            F.lit(_TOP_TREE_ID).cast("long"),
            F.lit(self._n_trees).cast("long"),
            "tree",
        )
        tree_proofs = self._with_proofs(
            self.trees.select(*top_leaf_cols).toDF("tree", "n_leaves", "index")
        )
        tree_proofs = materialize(
            tree_proofs.select(F.col("index").alias("tree"), "proof")
        )
        proofs = self._with_proofs(
            skew_aware_join(leaves, self.trees.select("tree", "subroot"), "tree"),
            tree_proofs,
        )
        root = F.lit(self.root).cast("string").alias("root")
        return proofs.select(
            "doc_id", "leaf", "subroot", root, "proof", *passthrough_cols
        )

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return (doc_id, leaf, subroot, root, proof) for all leaves, or only those whose `doc_id` is in `ids`.

        A proof lists the `left` or `right` sibling at each level from the leaf to the root. The other side is empty,
        and both are empty for a node with no sibling.
        """
        if ids is None:
            return self._proven(self.leaves)
        return self._proven(
            materialize(
                skew_aware_join(
                    self.leaves, ids.select("doc_id").distinct(), "doc_id", "semi"
                )
            )
        )

    def audit(self, documents: DataFrame) -> DataFrame:
        """Verify a copy of the corpus. Return all `proofs` plus `folded_root`, recomputed from the copy, and `verified`.

        Each leaf is matched to a row with the recorded digest, falling back to the row with the same ID and the
        smallest digest. ID matching is null-safe. If no row matches, `folded_root` is null. Use `unrecorded` to find
        added rows.
        """
        join_key = F.struct("doc_id").alias("key")
        hashed = documents.select(join_key, leaf_digest(self.fields).alias("presented"))
        actual_digests = materialize(hashed.distinct())
        by_digest = actual_digests.select(
            F.col("presented").alias("leaf"), F.lit(True).alias("is_intact")
        )
        by_id = actual_digests.groupBy("key").agg(F.min("presented").alias("presented"))
        leaves = materialize(
            salted_join(self.leaves.select("*", join_key), by_digest, "leaf", "left")
        )
        matched_digest = F.when(F.col("is_intact"), F.col("leaf")).otherwise(
            F.col("presented")
        )
        leaves = (
            salted_join(leaves, by_id, "key", "left")
            .withColumn("presented", matched_digest)
            .drop("key", "is_intact")
        )
        return (
            self._proven(materialize(leaves), "presented")
            .withColumn("folded_root", compute_root_from_proof("presented", "proof"))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("presented")
        )

    def unrecorded(self, documents: DataFrame) -> DataFrame:
        """Return the distinct (doc_id, leaf) of rows missing from the manifest, i.e. modified or added rows."""
        actual_leaves = documents.select(
            "doc_id", leaf_digest(self.fields).alias("leaf")
        ).distinct()
        return actual_leaves.join(
            self.leaves.select("leaf").distinct(), "leaf", "anti"
        ).select("doc_id", "leaf")


def build_audit_report(
    documents: DataFrame, replica: DataFrame, folder: str
) -> DataFrame:
    """Write a manifest of `documents` and audit `replica` against it, reporting each proof as its siblings' SHA-256."""
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    audited = (
        write_manifest(documents, folder)
        .audit(replica)
        .withColumn("proof_sha256", F.sha2(siblings, 256))
    )
    return audited.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
