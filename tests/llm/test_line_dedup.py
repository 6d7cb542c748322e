"""Test line deduplication against a sequential, single-pass reference that tracks seen chunks by their full text."""

from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gazetile.llm import line_dedup

SCHEMA = "doc_id long, text string"


def make_numbered_lines(label: str, n_lines: int) -> list[str]:
    return [f"{label} line {i}" for i in range(n_lines)]


def find_repeated_passage_lines(
    lines: list[str], occurrences: dict[str, list]
) -> set[int]:
    """Return the indices of lines in repeated passages of more than 50 words.

    Each match with an earlier occurrence is extended to its maximal length. Updates `occurrences` in place.
    """
    duplicate_indices = set()
    for start, line in enumerate(lines):
        for other_lines, other_start in occurrences[line]:
            if (
                start
                and other_start
                and lines[start - 1] == other_lines[other_start - 1]
            ):
                continue
            max_length = min(len(lines) - start, len(other_lines) - other_start)
            length = next(
                (
                    n
                    for n in range(max_length)
                    if lines[start + n] != other_lines[other_start + n]
                ),
                max_length,
            )
            if len("\n".join(lines[start : start + length]).encode().split()) > 50:
                non_blank = [
                    i for i in range(start, start + length) if lines[i].encode().strip()
                ]
                duplicate_indices.update(range(non_blank[0], non_blank[-1] + 1))
        occurrences[line].append((lines, start))
    return duplicate_indices


def reference_deduplicate(rows: list[tuple]) -> list[tuple]:
    seen = set()
    occurrences = defaultdict(list)
    results = []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        duplicate_indices = find_repeated_passage_lines(lines, occurrences)
        non_blank = [i for i, line in enumerate(lines) if line.encode().strip()]
        pairs = {
            (prev + 1, curr - prev + 1)
            for prev, curr in pairwise(non_blank)
            if lines[prev] == lines[curr]
        }
        for start, n_lines in sorted(
            pairs
            | {chunk[1:] for chunk in line_dedup.line_chunks((text or "").encode())}
        ):
            indices = range(start - 1, start - 1 + n_lines)
            if (chunk := tuple(lines[i] for i in indices)) in seen:
                duplicate_indices.update(indices)
            seen.add(chunk)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results.append((doc_id, text and deduplicated_text, len(duplicate_indices)))
    return results


def test_chunks_cover_all_lines_and_are_shift_resistant():
    shared = make_numbered_lines("shared", 300)
    chunks = line_dedup.line_chunks("\n".join(shared).encode())
    assert [
        start + offset for _, start, n_lines in chunks for offset in range(n_lines)
    ] == list(range(1, 301))
    assert min(n_lines for *_, n_lines in chunks) == 2
    for n_inserted in range(1, 6):
        shifted = line_dedup.line_chunks(
            "\n".join(make_numbered_lines("new", n_inserted) + shared).encode()
        )
        assert {chunk[0] for chunk in chunks[2:]} <= {chunk[0] for chunk in shifted}


def test_line_dedup(spark, folder, corpus):
    expected = reference_deduplicate([(row["doc_id"], row["text"]) for row in corpus])
    assert sorted(line_dedup.line_dedup(spark, folder).collect()) == expected
    lines_before, lines_after = (
        {line for text in texts for line in (text or "").split("\n") if line.strip()}
        for texts in ([row["text"] for row in corpus], [row[1] for row in expected])
    )
    assert lines_before == lines_after and any(row[2] for row in expected)


def test_removes_only_duplicate_chunks_and_long_passages(spark):
    shared = make_numbered_lines("shared", 40)
    passage = " ".join(f"word{i}" for i in range(51))
    rows = [
        (
            n,
            "\n".join(
                [*make_numbered_lines(f"own {n}", 1 + n % 7), *shared, f"end {n}"]
            ),
        )
        for n in range(600)
    ]
    rows += [
        (600 + n, f"before {n}\n{passage}\nafter {n}\nShort and common.")
        for n in range(2)
    ]
    deduplicated_df = line_dedup.remove_repeated_chunks(
        spark.createDataFrame(rows, SCHEMA)
    )
    actual = dict(deduplicated_df.select("doc_id", "text").collect())
    assert (actual[0], actual[600], actual[601]) == (
        rows[0][1],
        rows[600][1],
        "before 1\nafter 1\nShort and common.",
    )
    for doc_id in range(1, 600):
        assert (
            actual[doc_id].count("shared") < 12
            and actual[doc_id].count("own") == 1 + doc_id % 7
        )


def test_removes_entire_duplicate_passage_regardless_of_surrounding_lines(spark):
    layouts = [[60 // n_lines] * n_lines for n_lines in range(2, 9)] + [
        [2, 60, 3],
        [49, 2, 1],
        [25, 0, 26],
        [1] * 51,
    ]
    rows, expected = [], []
    for layout_id, layout in enumerate(layouts):
        passage = [
            " ".join(f"w{layout_id}.{line}.{n}" for n in range(n_words))
            for line, n_words in enumerate(layout)
        ]
        for copy_index in range(20):
            doc_id = len(rows)
            before = make_numbered_lines(f"before {doc_id}", copy_index % 4)
            after = make_numbered_lines(f"after {doc_id}", copy_index % 5)
            rows.append((doc_id, "\n".join(before + passage + after)))
            expected.append(
                (doc_id, "\n".join(before + after), len(passage))
                if copy_index
                else (*rows[-1], 0)
            )
    assert (
        sorted(
            line_dedup.remove_repeated_chunks(
                spark.createDataFrame(rows, SCHEMA)
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("passage_words", [50, None])
def test_collapses_consecutive_duplicate_lines(spark, passage_words):
    rows, expected = [], []
    for n_lines in (3, 6, 7, 181, 200):
        line = f"one of {n_lines} equal short lines"
        for copy_index in range(3):
            doc_id = len(rows)
            before = f"before {doc_id}"
            after = f"after {doc_id}"
            retained = [] if copy_index else [line]
            rows.append(
                (doc_id, "\n".join([before, *[line] * (n_lines + copy_index), after]))
            )
            expected.append(
                (
                    doc_id,
                    "\n".join([before, *retained, after]),
                    n_lines + copy_index - len(retained),
                )
            )
    actual_df = line_dedup.remove_repeated_chunks(
        spark.createDataFrame(rows, SCHEMA), passage_words=passage_words
    )
    assert sorted(actual_df.collect()) == expected


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "xxh3_64_intdigest", len)
    rows = [(1, "aa\nbb"), (2, "cc\ndd"), (3, "cc\ndd")]
    actual_df = line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA))
    assert sorted(actual_df.collect()) == [
        (1, "aa\nbb", 0),
        (2, "cc\ndd", 0),
        (3, "", 2),
    ]


def test_edge_case_rows(spark):
    long_text = "\n".join(make_numbered_lines("long", 30_000) * 2)
    ((_, long_result, n_removed),) = reference_deduplicate([(7, long_text)])
    cases = [
        ((None, "a\nb"), ("a\nb", 0)),
        ((1, "a\nb"), ("", 2)),
        ((2, "c\n\nd\n"), ("c\n\nd\n", 0)),
        ((2, "c\n\nd\n"), ("c\n\nd\n", 0)),
        ((3, None), (None, 0)),
        ((4, ""), ("", 0)),
        ((5, "\n \n\n"), ("\n \n\n", 0)),
        ((6, "\n \n\n"), ("\n \n\n", 0)),
        ((7, long_text), (long_result, n_removed)),
    ]
    extra_columns = {
        name: F.lit("extra") for name in ("key", "lines", "n_lines_removed")
    }
    documents_df = spark.createDataFrame([row for row, _ in cases], SCHEMA).withColumns(
        extra_columns
    )
    actual = line_dedup.remove_repeated_chunks(documents_df).collect()
    expected = [(row[0], text, "extra", "extra", n) for row, (text, n) in cases]
    assert (
        sorted(actual, key=lambda row: row.doc_id or 0) == expected
        and n_removed > 29_980
    )
    assert line_dedup.remove_repeated_chunks(documents_df.limit(0)).collect() == []
