"""Evaluate the classifier on held-out labels, and check the rules against pure-Python word counts."""

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gazetile.llm import quality

# Synthetic low-quality text.
SPAM_TEXT = "BUY!! NOW!! ### $$$ CLICK!! &&& "


def select_long_good_texts(corpus: list[dict], labels: dict[int, int]) -> list[str]:
    good_texts = (
        row["text"]
        for row in corpus
        if labels.get(row["doc_id"]) and row["lang"] == "en"
    )
    return [text for text in good_texts if text and len(text) > 1500]


def reference_base_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_chunks_cover_every_sliding_window():
    text = "".join(map(chr, np.random.default_rng(0).integers(33, 127, 1000)))
    for length in (5, 64, 65, 124, 125, 1000):
        counts = (
            chunks := quality.ByteChunks(pa.array(["other", text[:length], None]))
        ).counts
        symbols = chunks.take(np.ones(counts[1], int), np.arange(counts[1]))
        decoded_chunks = [
            bytes(chunk[chunk < 256].tolist()).decode() for chunk in symbols
        ]
        assert all(
            any(text[i : i + 5] in chunk for chunk in decoded_chunks)
            for i in range(length - 4)
        )
        assert (
            all(chunk in text[:length] for chunk in decoded_chunks) and counts[2] == 1
        )


def random_network() -> quality.ByteConvNet:
    rng = np.random.default_rng(1)
    return quality.ByteConvNet(
        *(rng.normal(0, 0.3, shape) for shape in ((5, 258, 3), (3, 4), 4, 4, 1))
    )


def reference_probability(net: quality.ByteConvNet, text: bytes) -> float:
    last_start, logits = max(len(text) - 64, 0), []
    n_strides = math.ceil(last_start / 60)
    for chunk in (
        text[chunk_index * last_start // max(n_strides, 1) :][:64]
        for chunk_index in range(n_strides + 1)
    ):
        repeat_mask = [
            i > 3 and chunk[i - 3 : i + 1] in chunk[max(i - 27, 0) : i]
            for i in range(len(chunk))
        ]
        symbols = [
            257 if is_repeat else byte for byte, is_repeat in zip(chunk, repeat_mask)
        ] + [256] * (64 - len(chunk))
        activations = [
            sum(net.filters[offset, symbols[i + offset]] for offset in range(5))
            for i in range(60)
        ]
        hidden = np.maximum(
            np.max(activations, axis=0) @ net.hidden + net.hidden_bias, 0
        )
        logits.append(hidden @ net.output + net.output_bias[0])
    return 1 / (1 + math.exp(-sum(logits) / len(logits)))


def test_scores_match_reference_forward_pass(corpus, monkeypatch):
    monkeypatch.setattr(quality, "_CHUNKS_AT_ONCE", 7)
    net = random_network()
    texts = ["", "é", SPAM_TEXT * 9, *(row["text"] or "" for row in corpus[:5])]
    assert net.score(pa.array(texts)) == pytest.approx(
        [reference_probability(net, text.encode()) for text in texts]
    )


def test_gradients_match_finite_differences():
    net = random_network()
    texts = ["a plain sentence", SPAM_TEXT]
    labels = np.array([1, 0])

    def compute_loss(model: quality.ByteConvNet) -> float:
        good_score, spam_score = (
            reference_probability(model, text.encode()) for text in texts
        )
        return -(math.log(good_score) + math.log(1 - spam_score)) / 2

    chunks = quality.ByteChunks(pa.array(texts)).take(np.arange(2), np.zeros(2, int))
    for name, weights, gradient in zip(net._fields, net, net.gradients(chunks, labels)):
        step = np.random.default_rng(2).normal(0, 1e-7, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(net._replace(**{name: weights + sign * step}))
            for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ) and gradient.any()


def test_training_samples_every_chunk_of_long_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "_fit_network", lambda batches, *_: batches)
    text = "".join(map(chr, np.random.default_rng(0).integers(33, 127, 60_004)))
    documents = spark.createDataFrame(
        [(1, text, 1)], "doc_id long, text string, quality int"
    )
    assert (
        len(
            np.unique(
                quality.train_quality_classifier(documents, documents).reshape(-1, 64),
                axis=0,
            )
        )
        == 1000
    )


def test_quality_classifier(spark, folder, corpus, quality_labels):
    actual = sorted(quality.quality_classifier(spark, folder).collect())
    assert [row[:2] for row in actual] == [
        (row["doc_id"], zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in corpus
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        predictions = [
            row.predicted
            for row in actual
            if row.held_out and quality_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_classifier_scores_full_texts_and_ignores_held_out_labels(
    spark, corpus, quality_labels
):
    good_texts = select_long_good_texts(corpus, quality_labels)[:40]
    texts = [*good_texts, *(SPAM_TEXT * n for n in range(1, 41))]
    edge_cases = [
        (100, good_texts[0] + SPAM_TEXT * 50_000),
        (101, SPAM_TEXT + good_texts[0] * 500),
        (102, None),
        (103, ""),
        (None, good_texts[0]),
    ]
    rows = [
        (*row, "old") for row in [*enumerate(texts), (0, good_texts[0]), *edge_cases]
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")

    def collect_scores(flip_held_out: bool) -> list[tuple]:
        flipped = [
            flip_held_out and zlib.crc32(b"%d" % doc_id) % 3 == 1
            for doc_id in range(80)
        ]
        labels = [
            (doc_id, int((doc_id < 40) != flip)) for doc_id, flip in enumerate(flipped)
        ]
        labels += [(None, 1), (102, None)]
        scored = quality.classify_with_holdout(
            documents, spark.createDataFrame(labels * 2, "doc_id long, quality int")
        )
        return scored.select("doc_id", "score").collect()

    actual = collect_scores(False)
    scores = dict(actual)
    assert len(actual) == len(rows) and actual == collect_scores(True)
    assert (
        scores[100] < 0.5 < scores[101]
        and scores[102] == scores[103]
        and scores[None] == scores[0] > 0.5
    )


def test_scores_default_to_one_half_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    documents = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert quality.classify_with_holdout(documents, labels).select(
        "score", "predicted"
    ).collect() == [(0.5, 1)]
    assert quality.classify_with_holdout(documents.limit(0), labels).collect() == []


@pytest.mark.parametrize("piece_chars", [1, 3, 1000])
def test_character_counts_are_independent_of_chunk_size(piece_chars):
    counts = quality._count_character_classes(
        pa.array(["Äb c#", None, "", "天1.😀😀"]), piece_chars
    )
    assert counts.tolist() == [
        [1, 1, 2, 1, 0, 0, 0, 0],
        [0] * 8,
        [0] * 8,
        [0, 0, 0, 0, 1, 1, 1, 2],
    ]


def test_jensen_shannon_distance():
    counts = np.array([[5, 0, 0], [0, 1, 1], [1, 1, 0]])
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    assert quality.jensen_shannon(counts, np.array([1.0, 0, 0])) == pytest.approx(
        expected
    )


def test_quality_rules(spark, folder, corpus, quality_labels):
    actual = sorted(quality.quality_rules(spark, folder).collect())
    assert [row[:7] for row in actual] == [
        (row["doc_id"], *reference_base_metrics(row["text"])) for row in corpus
    ]
    assert not any(row.kept and row.base_failed for row in actual)
    for label, min_recall in ((0, 0.8), (1, 0.99)):
        predictions = [
            row.kept
            for row in actual
            if not row.base_failed and quality_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_language_references_and_distances_match_python_counts(spark, folder, corpus):
    def build_histograms(text: str) -> tuple[Counter, Counter]:
        class_counts = Counter()
        for character, n in Counter(text).items():
            class_counts[quality._character_class(character)] += n
        return class_counts, Counter(re.findall(r"[^\x20\x09-\x0D]+", text.lower()))

    def js_distance(
        doc_counts: Counter, corpus_counts: Counter, bins: list[str]
    ) -> float:
        p, q = (
            [counts[name] / counts.total() for name in bins]
            for counts in (doc_counts, corpus_counts)
        )
        pairs = list(zip([*p, 1 - sum(p)], [*q, 1 - sum(q)]))
        return math.sqrt(
            max(
                sum(
                    x * math.log2(2 * x / sum(pair))
                    for pair in pairs
                    for x in pair
                    if x > 1e-12
                )
                / 2,
                0,
            )
        )

    english_docs = [
        row
        for row in corpus
        if row["lang"] == "en" and not reference_base_metrics(row["text"])[-1]
    ]
    class_counts, word_counts = build_histograms(
        " ".join(row["text"] for row in english_docs)
    )
    class_counts["space"] -= len(english_docs) - 1
    common_words = sorted(
        filter(str.isalpha, word_counts), key=lambda word: (-word_counts[word], word)
    )[:16]
    actual = {row.doc_id: row for row in quality.quality_rules(spark, folder).collect()}
    for document in english_docs:
        (doc_classes, doc_words), row = (
            build_histograms(document["text"]),
            actual[document["doc_id"]],
        )
        char_distance = js_distance(doc_classes, class_counts, list(class_counts))
        word_distance = js_distance(doc_words, word_counts, common_words)
        assert (row.char_distance, row.word_distance) == pytest.approx(
            (char_distance, word_distance), abs=1e-6
        )
        is_char_outlier = (
            doc_classes.total() >= 100
            and char_distance**2 > 0.3**2 + 7 / (4 * math.log(2) * doc_classes.total())
        )
        is_word_outlier = (
            doc_words.total() >= 40
            and word_distance**2 > 0.15**2 + 16 / (4 * math.log(2) * doc_words.total())
        )
        assert row.kept == (not is_char_outlier and not is_word_outlier)


def test_rules_on_edge_case_rows(spark, corpus, quality_labels):
    good_texts = select_long_good_texts(corpus, quality_labels)[:30]
    unique_words = [f"w{i}" for i in range(70)]
    edge_cases = [
        None,
        "",
        " \n\t",
        "a\n\na\n \na\r\na b <c> 😀\x1c\v|",
        "x " * 8,
        "x " * 9,
        " ".join(
            unique_words[:9] + unique_words[:51]
        ),  # exactly 30% of the words are repeated
        " ".join(unique_words[:9] + unique_words[:50]),
        "\n".join(good_texts * 30),
    ]
    language_cases = [
        (good_texts[0], None),
        (good_texts[0], "unknown"),
        (good_texts[0].upper(), "en"),
        (good_texts[0].upper(), None),
    ]
    rows = [
        (text, "en") for text in good_texts + edge_cases + edge_cases
    ] + language_cases
    documents = spark.createDataFrame(
        [(*row, "old") for row in rows], ["text", "lang", "kept"]
    ).coalesce(2)
    references = quality.build_language_references(documents, min_chars=50_000)
    (reference,) = references.collect()
    assert reference.lang == "en" and "the" in reference.common_words

    actual = quality.apply_quality_rules(documents, references).collect()
    assert [row[2:8] for row in actual] == [
        reference_base_metrics(text) for text, _ in rows
    ]
    assert [row.kept for row in actual[-4:]] == [True, True, False, False]
    assert all((row.char_distance is None) == (row.n_words == 0) for row in actual)
    without_references = quality.apply_quality_rules(
        documents, references.limit(0)
    ).collect()
    assert all(row.kept != row.base_failed for row in without_references)


def test_smallest_of_many_languages_uses_its_own_reference(
    spark, tmp_path, either_join
):
    # Synthetic languages: 1,000 with identical text, plus a smaller one in a different script.
    latin = " ".join(map("".join, product("abcdefghi", repeat=3)))
    hebrew = " ".join(map("".join, product("אבגדהוזח", repeat=3)))
    rows = [(i, latin, f"lang{i}") for i in range(1000)] + [(1000, hebrew, "small")]
    rows += [(1001, latin, None), (1002, hebrew, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    documents.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    actual = quality.quality_rules(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in actual if row.kept) == list(range(1003))
    assert all(row.char_distance < 1e-6 and row.word_distance < 1e-6 for row in actual)


def test_rules_on_empty_input(spark):
    documents = spark.createDataFrame([], "text string, lang string")
    assert (
        quality.apply_quality_rules(
            documents, quality.build_language_references(documents)
        ).collect()
        == []
    )
