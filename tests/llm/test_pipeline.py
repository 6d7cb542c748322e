"""Validate each stage of the corpus pipeline against the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.test_jaccard import brute_force_groups
from tests.llm.test_line_dedup import reference_deduplicate


def run_stages(spark, input_dir: str, output_dir: str) -> list[list[dict]]:
    corpus_pipeline.run(spark, input_dir, output_dir)
    return [
        pq.read_table(f"{output_dir}/{name}").sort_by("doc_id").to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def get_texts(rows: list[dict]) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in rows]


def test_each_stage_applies_its_transformation(
    spark, folder, corpus, quality_labels, tmp_path
):
    filtered, cleaned, deduplicated, mixed, encoded = run_stages(
        spark, folder, str(tmp_path)
    )
    assert all(
        list(rows[0]) == list(corpus[0])
        for rows in (filtered, cleaned, deduplicated, mixed)
    )

    label_counts = Counter(quality_labels.values())
    kept_counts = Counter(quality_labels.get(row["doc_id"]) for row in filtered)
    assert set(get_texts(filtered)) < set(get_texts(corpus))
    assert (
        kept_counts[1] > 0.97 * label_counts[1]
        and kept_counts[0] < 0.1 * label_counts[0]
    )

    assert get_texts(cleaned) == [
        (doc_id, text)
        for doc_id, text, n in reference_deduplicate(get_texts(filtered))
        if not n or text.strip()
    ]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in cleaned
        if row["text"] and row["n_chars"]
    )

    assert [row["doc_id"] for row in deduplicated] == sorted(
        {row[2] for row in brute_force_groups(get_texts(cleaned))}
    )
    assert set(get_texts(mixed)) < set(get_texts(deduplicated)) and set(
        Counter(get_texts(mixed)).values()
    ) == {1, 2}
    assert [row["doc_id"] for row in encoded] == [row["doc_id"] for row in mixed]
    assert all(
        row["round_trip_ok"] and row["n_tokens"] == len(row["token_ids"])
        for row in encoded
    )


@pytest.mark.parametrize("n_rows", [0, 8])
def test_edge_case_rows_and_empty_input(spark, tmp_path, n_rows):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    documents = {
        "doc_id": [1, 1, 2, 3, 4, 5, 6, None],
        "text": [
            "twice here",
            "twice here",
            None,
            "",
            long_text,
            f"{long_text} more",
            "no source",
            "no id",
        ],
        "lang": ["en", "en", None, "en", "en", "en", None, "en"],
        "source": ["a", "a", "a", "a", "b", "b", None, "a"],
        "n_chars": [10, 10, None, 0, None, None, 9, 5],
        **dict.fromkeys(
            ("score", "document", "others", "original", "key", "size", "copy", "a.`b"),
            ["extra"] * 8,
        ),
    }
    pq.write_table(pa.table(documents)[:n_rows], tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]})[:0], tmp_path / "labels.parquet"
    )
    *_, deduplicated, mixed, encoded = run_stages(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    assert [row["doc_id"] for row in deduplicated] == [1, 2, 3, 4, 6, None][:n_rows]
    assert all(
        row in deduplicated and list(row) == list(documents) and row["copy"] == "extra"
        for row in mixed
    )
    assert len(encoded) == len(mixed) >= len(deduplicated) and all(
        row["round_trip_ok"] for row in encoded
    )
