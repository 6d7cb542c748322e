"""Test near-duplicate grouping against a brute-force comparison of all pairs of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from gazetile.llm import counting, jaccard

SCHEMA = "doc_id long, text string"


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_groups(
    rows: list[tuple], width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        if groups[a] is not groups[b] and not shingles_a.isdisjoint(shingles_b):
            if 100 * len(shingles_a & shingles_b) >= threshold_percent * len(
                shingles_a | shingles_b
            ):
                groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), len(group))
        for doc_id, group in groups.items()
    )


def collect_duplicate_groups(documents_df, **kwargs) -> list[tuple]:
    return sorted(
        jaccard.group_near_duplicates(documents_df, **kwargs).drop("digest").collect()
    )


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_jaccard_join(spark, folder, corpus):
    expected = brute_force_groups(
        [(document["doc_id"], document["text"]) for document in corpus]
    )
    assert sorted(jaccard.jaccard_join(spark, folder).collect()) == expected


@pytest.mark.parametrize("percent, max_outsiders", [(75, 1), (55, 16)])
def test_groups_match_brute_force_with_many_pairs_near_threshold(
    spark, without_broadcasts, percent, max_outsiders
):
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(22 if percent == 75 else 45)]
    rows = [
        (doc_id, " ".join(rng.sample(words, rng.randint(1, 17))))
        for doc_id in range(400)
    ]
    expected = brute_force_groups(rows, 1, percent)
    assert 100 < len({row[2] for row in expected}) < 395
    documents_df = spark.createDataFrame(rows, SCHEMA)
    assert (
        collect_duplicate_groups(
            documents_df, shingle_words=1, percent=percent, max_outsiders=max_outsiders
        )
        == expected
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        words = make_numbered_words(0, 120).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(120)] = f"x{rng.randrange(3)}"
        rows.append((doc_id, " ".join(words)))

    candidate_counts = []
    original_fn = jaccard._verified

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert collect_duplicate_groups(
        spark.createDataFrame(rows, SCHEMA)
    ) == brute_force_groups(rows)
    assert sum(candidate_counts) < 900 * 899 / 2 / 5


def test_prunes_candidate_pairs_for_pages_sharing_a_template(spark, monkeypatch):
    """About a fifth of each page is unique, so pages can match the near-bare templates but not each other."""
    template = make_numbered_words(0, 100)
    rows = [
        (n, f"{template} {make_numbered_words(1000 * n, 1000 * n + 22 + n % 14)}")
        for n in range(1, 801)
    ]
    rows += [(801, template), (802, f"{template} extra"), (803, f"{template} more")]
    candidate_counts = []
    original_fn = jaccard._meetings

    def count_candidates(entries_df):
        candidate_counts.append(original_fn(entries_df).count())
        return original_fn(entries_df)

    monkeypatch.setattr(jaccard, "_meetings", count_candidates)
    monkeypatch.setattr(counting, "_MAX_FAN_OUT", 6)
    assert collect_duplicate_groups(
        spark.createDataFrame(rows, SCHEMA)
    ) == brute_force_groups(rows)
    assert sum(candidate_counts) < 100 * len(rows)


def test_finds_all_near_duplicate_pairs_among_distinct_texts(spark):
    rows = [
        (doc_id, make_numbered_words(doc_id % 40, 100 + doc_id % 40))
        for doc_id in range(45)
    ]
    sets = [shingles(text) for _, text in rows[:40]]
    similarities = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(40), 2)
    ]
    pairs_df, members_df = jaccard.find_near_duplicate_pairs(
        spark.createDataFrame(rows, SCHEMA)
    )
    assert sorted(pairs_df.collect()) == [
        pair for pair in similarities if pair[2] >= 0.75
    ]
    assert sorted(members_df.collect()) == [
        (doc_id, doc_id % 40) for doc_id in range(45)
    ]


def test_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    rows = [
        (
            1,
            make_numbered_words(0, 7),
        ),  # Shares 3 of doc 2's 4 shingles: exactly at the threshold
        (2, make_numbered_words(0, 8)),
        (3, make_numbered_words(0, 9)),  # Matches doc 2 but not doc 1
        (
            4,
            make_numbered_words(100, 178),
        ),  # Shares 74 of doc 5's 100 shingles: just below the threshold
        (5, make_numbered_words(100, 204)),
        (6, "Few  Words\n"),
        (7, "\tfew words"),
        (8, "few words more"),
        (9, "É"),
        (10, "é"),
        (11, None),
        (12, None),
        (13, ""),
        (14, " \n"),
        (15, make_numbered_words(1_000, 200_000)),
        (-16, make_numbered_words(9_000, 210_000)),
        (17, "same " * 1000),
        (18, "same " * 5),
    ]
    documents_df = spark.createDataFrame(
        [(*row, 1, 2, 3) for row in rows], f"{SCHEMA}, digest int, node int, key int"
    )
    assert collect_duplicate_groups(documents_df) == brute_force_groups(rows)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (1, make_numbered_words(0, 50)),
        (1, make_numbered_words(0, 50)),
        (None, make_numbered_words(0, 51)),
        (2, make_numbered_words(1, 50)),
        (None, "alone here"),
        (3, None),
        (4, None),
    ]
    documents_df = spark.createDataFrame(
        [(*row, "extra") for row in rows], f"{SCHEMA}, key string"
    )
    actual = jaccard.drop_near_duplicates(documents_df).orderBy("doc_id").collect()
    assert actual == [(*rows[i], "extra") for i in (4, 0, 5, 6)]


def test_deduplicate_texts_emits_each_text_once(spark):
    rows = [(1, "same id"), (None, "no id"), (2, "same id")] * 500 + [
        (3, "two ids"),
        (4, "two ids"),
        (None, "single"),
    ]
    *_, texts_df = jaccard._deduplicate_texts(spark.createDataFrame(rows, SCHEMA))
    assert sorted(row.text for row in texts_df.collect()) == [
        "no id",
        "same id",
        "single",
        "two ids",
    ]


def test_empty_input(spark):
    assert collect_duplicate_groups(spark.createDataFrame([], SCHEMA)) == []


def test_prefix_extends_over_rare_shingles_and_stops_at_frequent_ones():
    assert (
        jaccard.choose_required_matches(
            np.full(400, 3), shortest_prefix=100, n_shingles=400
        )
        == 8
    )
    assert (
        jaccard.choose_required_matches(
            np.repeat([3, 10**6], [102, 298]), shortest_prefix=100, n_shingles=400
        )
        == 3
    )
    assert (
        jaccard.choose_required_matches(np.full(4, 3), shortest_prefix=2, n_shingles=4)
        == 1
    )
