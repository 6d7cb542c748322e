"""Test language identification, measuring accuracy on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from gazetile.llm import language

SCHEMA = "text string, lang string"

# Synthetic training sentences.
EXAMPLES = [
    ("the weather is nice and the children are playing with their dog", "en"),
    ("das Wetter ist schön und die Kinder spielen mit ihrem Hund", "de"),
    ("het weer is mooi en de kinderen spelen met hun hond", "nl"),
    ("il fait beau et les enfants jouent avec leur chien", "fr"),
    ("天气很好，孩子们在和狗玩", "zh"),
]


@pytest.fixture(scope="module")
def model(spark) -> list[language.FamilyClassifier]:
    invalid_rows = [(None, "xx"), ("123", "xx"), ("no language given", None)]
    return language.train_language_model(
        spark.createDataFrame(EXAMPLES * 2 + invalid_rows, SCHEMA)
    )


def test_language_id(spark, folder, corpus):
    predictions = sorted(language.language_id(spark, folder).collect())
    is_correct = []
    for row, document in zip(predictions, corpus, strict=True):
        assert (
            row.held_out == (zlib.crc32(b"%d" % document["doc_id"]) % 5 == 0)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred == "und") == (
            not regex.search(r"\p{L}", document["text"] or "")
        )
        if row.held_out and document["lang"] and document["text"]:
            is_correct.append(row.lang_pred == document["lang"])
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_trains_pairwise_classifiers_only_within_a_family(model):
    assert [
        (family.name, family.languages, len(family.pair_weights)) for family in model
    ] == [
        ("germanic", ["de", "en", "nl"], 3),
        ("romance", ["fr"], 0),
        ("zh", ["zh"], 0),
    ]


def reference_features(text: str) -> dict[int, float]:
    normalized = regex.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = (
        normalized[i : i + length]
        for length in range(1, 5)
        for i in range(len(normalized) - length + 1)
    )
    counts = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 20 for ngram in ngrams
    )
    return {bucket: math.sqrt(n / counts.total()) for bucket, n in counts.items()}


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 1000])
def test_counts_ngrams_exactly_once_across_chunk_boundaries(monkeypatch, piece_bytes):
    monkeypatch.setattr(language, "_PIECE_BYTES", piece_bytes)
    texts = [
        "",
        "a",
        "far 1234567890 1234567890 apart",
        *(text for text, _ in EXAMPLES),
    ]
    for text, features in zip(texts, language.extract_ngram_features(pa.array(texts))):
        assert {
            bucket: features[bucket] for bucket in np.flatnonzero(features)
        } == pytest.approx(reference_features(text))


def test_predictions_match_two_stage_reference_classifier(spark, model, corpus):
    def predict(text: str) -> str:
        def compute_margin(weights: np.ndarray) -> float:
            return sum(
                float(weights[bucket]) * value for bucket, value in features.items()
            )

        features = reference_features(text)
        family = max(model, key=lambda family: compute_margin(family.weights))
        margins = {lang: [] for lang in family.languages}
        for pair, weights in family.pair_weights.items():
            for lang_index, sign in zip(pair, (1, -1)):
                margins[family.languages[lang_index]].append(
                    sign * compute_margin(weights)
                )
        return max(
            margins,
            key=lambda lang: (
                sum(m > 0 for m in margins[lang]),
                min(margins[lang], default=0),
            ),
        )

    texts = [
        row["text"] for row in corpus[:60] if regex.search(r"\p{L}", row["text"] or "")
    ]
    texts += [word for text, _ in EXAMPLES for word in text.split()]
    actual = language.identify_languages(
        spark.createDataFrame(zip(texts), "text string"), model
    ).collect()
    assert [row.lang_pred for row in actual] == list(map(predict, texts))


def test_ties_resolve_to_first_label(spark):
    zeros = np.zeros(4096, np.float32)
    tied_model = [
        language.FamilyClassifier(
            name, [f"{name}1", f"{name}2"], zeros, {(0, 1): zeros}
        )
        for name in "ab"
    ]
    documents_df = spark.createDataFrame([("x", None)], SCHEMA)
    assert (
        language.identify_languages(documents_df, tied_model).first().lang_pred == "a1"
    )


def test_edge_case_texts(spark, model):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 = 15 €", "und"),
        ("THE CHILDREN", "en"),
        ("THE CHILDREN", "en"),
        ("天气", "zh"),
        (EXAMPLES[0][0] * 100 + f" {EXAMPLES[1][0]}" * 50_000, "de"),
    ]
    documents_df = spark.createDataFrame(
        [(text, "fr", "old") for text, _ in cases], f"{SCHEMA}, score string"
    ).coalesce(1)
    actual = language.identify_languages(documents_df, model).collect()
    assert [row.lang_pred for row in actual] == [lang for _, lang in cases]
    assert (
        all((row.score == 0) == (row.lang_pred == "und") for row in actual)
        and actual[3] == actual[4]
    )


def test_training_sample_includes_rare_languages(spark):
    rows = [(f"{EXAMPLES[0][0]} {i}", "en") for i in range(2000)] + [EXAMPLES[3]]
    model = language.train_language_model(
        spark.createDataFrame(rows, SCHEMA), max_documents=20
    )
    assert [family.languages for family in model] == [["en"], ["fr"]]


def test_empty_training_set_and_empty_input(spark, model):
    documents_df = spark.createDataFrame([("text", None)], SCHEMA)
    empty_model = language.train_language_model(documents_df.limit(0))
    assert language.identify_languages(documents_df, empty_model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
    assert language.identify_languages(documents_df.limit(0), model).collect() == []
