"""Test the divergence audit against SQL and a pure-Python reference that sums over every term."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
from pyspark.sql import functions as F

from gazetile.llm import divergence
from tests.support.session import settings

SCHEMA = "lang string, source string, text string"


def price(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def reference_audit(rows: list[tuple], min_documents: int) -> list[tuple]:
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    results = []
    for lang, source, text in rows:
        terms = [
            term.lower().decode()
            for term in re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode())
        ]
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smooth_and_normalize(lang: str, counts: Counter) -> dict[str, int]:
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    for (lang, source), counts in term_counts.items():
        by_source = {
            name: other
            for (other_lang, name), other in term_counts.items()
            if other_lang == lang
        }
        p, q = smooth_and_normalize(lang, counts), smooth_and_normalize(
            lang, sum(by_source.values(), Counter())
        )
        distances = {
            name: sum(
                map(price, p.values(), smooth_and_normalize(lang, other).values())
            )
            for name, other in by_source.items()
        }
        del distances[source]
        terms = {
            term: price(p[term], q[term])
            for term in p
            if counts[term] and p[term] > q[term]
        }
        for part, scores, limit in (("pair", distances, None), ("term", terms, 10)):
            ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            results += [
                (lang, source, part, item, scores[item], rank)
                for rank, item in enumerate(ranked, 1)
            ]
    return sorted(results)


def test_source_divergence_audit(spark, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(divergence.DIVERGENCE_AUDIT_SQL).fetchall()
    assert expected and sorted(
        divergence.source_divergence_audit(spark, folder).collect()
    ) == sorted(expected)


def test_distances_match_reference_with_small_tiles_and_skewed_sources(
    spark, without_broadcasts
):
    rng = random.Random(3)
    words = [a + b for a in "abcdefgh" for b in "stuvwxyz"]
    sources = ["hot"] * 6 + [f"source {i}" for i in range(10)]
    texts = (
        " ".join(rng.choices(words, range(len(words)), k=rng.randrange(30)))
        for _ in range(300)
    )
    rows = [
        (rng.choice(["en", "en", "de"]), rng.choice(sources), text) for text in texts
    ] + [("en", "silent", "1 2")]
    profiles = divergence.SourceProfiles(spark.createDataFrame(rows, SCHEMA))
    expected = [
        (lang, source, item, n)
        for lang, source, part, item, n, _ in reference_audit(rows, 10)
        if part == "pair"
    ]
    assert sorted(profiles.distances(block_size=3, stripe_size=7).collect()) == expected


def test_aggregates_term_counts_across_partitions_and_batches(spark):
    rows = [
        (lang, f"s{n % 3}", f"the the {'abcde'[n % 5]}" if n % 7 else "1")
        for n in range(60)
        for lang in "xy"
    ]
    rows += [("x", "digits", "1 " * 700_000), ("x", "late", "1 " * 700_000 + "the")]
    term_counts = defaultdict(Counter)
    doc_freqs = Counter()
    for lang, source, text in rows:
        for term, n in Counter(filter(str.isalpha, text.split())).items():
            term_counts[lang, term][source] += n
            doc_freqs[lang, term] += 1
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = sorted(
            divergence.count_terms(
                spark.createDataFrame(rows, SCHEMA).repartition(7)
            ).collect()
        )
    assert [(*row[:4], dict(zip(row.sources, row.n_uses))) for row in actual] == [
        (*key, doc_freqs[key], term_counts[key].total(), term_counts[key])
        for key in sorted(term_counts)
    ]


def test_tile_distances_are_exact_for_wide_products_and_large_counts():
    counts = list(np.random.default_rng(0).integers(0, 10**13, (2, 400, 5)))
    totals = [(side + 2).sum(axis=0) for side in counts]
    left, right = (
        [
            [1 + 10**9 * (n + 2) // total for n in source]
            for source, total in zip(side.T.tolist(), side_totals.tolist())
        ]
        for side, side_totals in zip(counts, totals)
    )
    assert divergence.tile_distances(counts, totals).tolist() == [
        [sum(map(price, p, q)) for q in right] for p in left
    ]


def test_edge_case_rows(spark, many_partitions):
    rows = [
        (None, None, "Tie tIE x1x ÉÉ é_é"),
        ("", "", "tie\x00x[y`z{é"),
        ("", "😀", "b a É\N{NO-BREAK SPACE}é"),
        ("", "😀", "b a É\N{NO-BREAK SPACE}é"),
        ("", "Ａ", "b a"),
        ("", "no text", None),
        ("", "no text either", ""),
        ("", "long", "once " + "a bb tie " * 300_000 + "z" * 1_500_000 + " once x"),
        ("no terms kept", "one", "alone"),
        ("no terms kept", "two", "apart"),
        ("one source", "only", "word"),
        ("one source", "only", "word"),
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(("term", "Group", "a.`b"), F.lit(1))
    )
    assert sorted(
        divergence.audit_sources(documents_df, min_documents=2).collect()
    ) == reference_audit(rows, 2)


def test_empty_input(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
