"""Reference Merkle tree implementation, built level by level without a node log or postorder positions."""

import hashlib
from collections import defaultdict


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            [
                digest("".join(levels[-1][start : start + 2]))
                for start in range(0, len(levels[-1]), 2)
            ]
        )
    return levels


def build_proof(tree: list[list[str]], index: int) -> list[tuple[str, str]]:
    proof = []
    for nodes in tree[:-1]:
        proof.append(
            (nodes[index - 1], "")
            if index % 2
            else ("", "".join(nodes[index + 1 : index + 2]))
        )
        index //= 2
    return proof


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node = digest(left + node + right)
    return node


def proofs(documents: list[dict]) -> list[tuple]:
    """Return (row, leaf, subroot, root, proof) for each document."""
    by_lang = defaultdict(list)
    for row in sorted(
        documents,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)),
    ):
        by_lang[row["lang"]].append(row)
    groups = [
        by_lang[lang]
        for lang in sorted(
            by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    trees = [build_tree_levels(list(map(leaf, rows))) for rows in groups]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees])
    return [
        (
            row,
            tree[0][index],
            tree[-1][0],
            top_tree[-1][0],
            build_proof(tree, index) + build_proof(top_tree, tree_id),
        )
        for tree_id, (rows, tree) in enumerate(zip(groups, trees))
        for index, row in enumerate(rows)
    ]
