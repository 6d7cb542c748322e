"""Test manifests against reference Merkle trees built level by level."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gazetile.llm.manifest import (
    FIELDS,
    Manifest,
    build_audit_report,
    compute_root_from_proof,
    postorder_position,
    write_manifest,
)
from tests.llm import plain_merkle as plain

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def postorder(tree: list[list], level: int, index: int) -> list:
    children = [
        child
        for child in (2 * index, 2 * index + 1)
        if level and child < len(tree[level - 1])
    ]
    return [
        node for child in children for node in postorder(tree, level - 1, child)
    ] + [tree[level][index]]


def assert_proofs(actual_df, documents: list[dict]) -> None:
    expected = [
        (row["doc_id"], *digests, tuple(proof))
        for row, *digests, proof in plain.proofs(documents)
    ]
    assert Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in actual_df.collect()
    ) == Counter(expected)


def test_positions_match_postorder_traversal():
    for n_leaves in range(1, 70):
        sizes = [
            -(-n_leaves // 2**level) for level in range((n_leaves - 1).bit_length() + 1)
        ]
        tree = [
            [postorder_position(level, i, n_leaves) for i in range(size)]
            for level, size in enumerate(sizes)
        ]
        assert postorder(tree, len(tree) - 1, 0) == list(range(sum(sizes)))


def test_corpus_proofs_match_reference(spark, folder, corpus, tmp_path):
    write_manifest(spark.read.parquet(f"{folder}/documents.parquet"), str(tmp_path))
    assert_proofs(Manifest(spark, str(tmp_path)).proofs(), corpus)


def test_small_blocks_produce_one_contiguous_log_per_tree(
    spark, tmp_path, without_broadcasts
):
    sizes = {"a": 1, "b": 2, "c": 4, "d": 5, "e": 16, "f": 17, "hot": 135}
    rows = [
        (7 * n % size, "web", lang, n, "text")
        for lang, size in sizes.items()
        for n in range(size)
    ]
    documents = [dict(zip(FIELDS, row)) for row in rows]
    manifest = write_manifest(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path), block_levels=2
    )
    assert_proofs(manifest.proofs(), documents)

    segments = manifest.log.orderBy("position").collect()
    for tree_id, lang in enumerate(sizes):
        tree = plain.build_tree_levels(
            [leaf for row, leaf, *_ in plain.proofs(documents) if row["lang"] == lang]
        )
        log = b""
        for segment in (segment for segment in segments if segment.tree == tree_id):
            assert segment.position * 32 == len(log) and len(segment.nodes) <= 6 * 32
            log += segment.nodes
        assert log.hex() == "".join(postorder(tree, len(tree) - 1, 0))


def test_audit_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(doc_id, "web", "en", 1, "x") for doc_id in range(9)]
    manifest = write_manifest(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path), block_levels=2
    )
    modified_df = spark.createDataFrame(
        [*rows[:7], (7, "web", "en", 1, "y"), (20, "web", "en", 1, "x")], SCHEMA
    )
    audit_by_id = {row.doc_id: row for row in manifest.audit(modified_df).collect()}
    assert {doc_id for doc_id, row in audit_by_id.items() if not row.verified} == {
        7,
        8,
    } and len(audit_by_id) == 9
    assert audit_by_id[8].folded_root is None and audit_by_id[7].folded_root not in (
        None,
        manifest.root,
    )
    assert sorted(row.doc_id for row in manifest.unrecorded(modified_df).collect()) == [
        7,
        20,
    ]

    proofs_df = manifest.proofs(
        spark.createDataFrame([(8,), (8,), (99,), (None,)], "doc_id long")
    )
    assert proofs_df.select(
        "doc_id", compute_root_from_proof("leaf", "proof")
    ).collect() == [(8, manifest.root)]


def test_edge_case_rows(spark, tmp_path, many_partitions):
    rows = [
        (1, "a", "😀", 3, "same"),
        (1, "a", "😀", 3, "same"),
        (1, "a", "😀", 3, "other"),
        (-2, "", "Ａ", 0, ""),
        (None, None, None, None, None),
        (3, "-", None, -1, "long é " * 300_000),
        (4, None, "", 2**63 - 1, "1:-"),
    ]
    conflicting_columns = dict.fromkeys(
        ("leaf", "Tree", "group", "index", "a.`b"), F.create_map(F.lit(1), F.lit(2))
    )
    documents_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    audit_df = write_manifest(documents_df, str(tmp_path)).audit(documents_df)
    assert_proofs(audit_df.where("verified"), [dict(zip(FIELDS, row)) for row in rows])


@pytest.mark.parametrize("rows", [[], [(5, "web", "en", 1, "x")]])
def test_empty_and_single_document_input(spark, tmp_path, rows):
    documents_df = spark.createDataFrame(rows, SCHEMA)
    leaves = [plain.leaf(dict(zip(FIELDS, row))) for row in rows]
    expected = [(5, leaf, leaf, leaf, plain.digest(""), leaf, True) for leaf in leaves]
    assert (
        build_audit_report(documents_df, documents_df, str(tmp_path)).collect()
        == expected
    )
    assert Manifest(spark, str(tmp_path)).root == next(iter(leaves), None)
