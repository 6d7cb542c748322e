"""Text quality filtering with a supervised classifier and with heuristic rules that need no labels."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetile.functions import evaluate_once
from gazetile.kernels.arrays import enumerate_counts
from gazetile.llm.batches import split_words, text_bytes, slice_by_byte_size
from gazetile.operators.skew import skew_aware_join
from gazetile.session import materialize

CHUNK_BYTES = 64
FILTER_BYTES = 5
_N_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
# The input vocabulary is the 256 byte values plus two special tokens: padding and a repeat marker.
_PADDING, _ECHO = 256, 257
_MAX_REPEAT_DISTANCE = 24
_CHUNKS_AT_ONCE = 1 << 14
_DOCUMENTS_PER_STEP, _CHUNKS_PER_VISIT = 32, 4


class ByteChunks:
    """Evenly spaced byte chunks that cover each text. `counts` holds the number of chunks per text.

    Chunks overlap so that every window of `FILTER_BYTES` lies within one, and texts shorter than a chunk are padded. A
    byte that ends a recently seen 4-gram is replaced with the `_ECHO` token: a narrow filter cannot compare bytes, and
    would otherwise have to memorise each repeated word.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, self._offsets = text_bytes(texts)
        self._windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
        )
        self._last_start = np.maximum(np.diff(self._offsets) - CHUNK_BYTES, 0)
        self.counts = 1 - (-self._last_start // _N_POSITIONS)

    def take(self, text: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Return a token matrix whose row i is chunk `number[i]` of text `text[i]`."""
        starts = self._offsets[text] + number * self._last_start[text] // np.maximum(
            self.counts[text] - 1, 1
        )
        columns = np.ascontiguousarray(self._windows[starts].T, np.uint32)
        four_grams = (
            columns[:-3] << 24 | columns[1:-2] << 16 | columns[2:-1] << 8 | columns[3:]
        )
        is_repeat = np.zeros(four_grams.shape, bool)
        for lag in range(1, _MAX_REPEAT_DISTANCE + 1):
            is_repeat[lag:] |= four_grams[lag:] == four_grams[:-lag]
        columns[3:][is_repeat] = _ECHO
        chunks = np.ascontiguousarray(columns.T, np.int16)
        chunks[
            np.arange(CHUNK_BYTES) >= (self._offsets[text + 1] - starts)[:, None]
        ] = _PADDING
        return chunks


class ByteConvNet(NamedTuple):
    """A byte-level CNN that maps each chunk to a logit through convolution, max pooling and one hidden layer.

    A document's logit is the mean of its chunk logits.
    """

    filters: np.ndarray  # axes: (window position, token, filter)
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return feature maps with axes (position, chunk, filter). On one-hot input, convolution sums weight rows."""
        tokens = np.ascontiguousarray(chunks.T, np.intp)
        feature_maps = self.filters[0].take(tokens[:_N_POSITIONS], axis=0)
        for shift in range(1, FILTER_BYTES):
            feature_maps += self.filters[shift].take(
                tokens[shift : shift + _N_POSITIONS], axis=0
            )
        return feature_maps

    def vote(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logit of each chunk."""
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. Chunks are built in batches to bound memory on long texts."""
        chunks, chunk_logits = ByteChunks(texts), []
        text_idx, chunk_idx = enumerate_counts(chunks.counts)
        for start in range(0, len(text_idx), _CHUNKS_AT_ONCE):
            batch = chunks.take(
                text_idx[start : start + _CHUNKS_AT_ONCE],
                chunk_idx[start : start + _CHUNKS_AT_ONCE],
            )
            # Small sub-batches keep the feature maps in the CPU cache.
            chunk_logits += [
                self.vote(self.convolve(batch[i : i + 48]).max(axis=0))[1]
                for i in range(0, len(batch), 48)
            ]
        logits = np.bincount(text_idx, np.concatenate(chunk_logits)) / chunks.counts
        return np.round(0.5 + 0.5 * np.tanh(logits / 2), 9)

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean cross-entropy gradient for each weight array. Every label must have equally many `chunks`."""
        feature_maps = self.convolve(chunks)
        n_filters = self.filters.shape[-1]
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        activations, logits = self.vote(pooled)
        predicted = 0.5 + 0.5 * np.tanh(
            logits.reshape(len(labels), -1).mean(axis=1) / 2
        )

        d_logits = np.repeat(predicted - labels, len(chunks) // len(labels)) / len(
            chunks
        )
        d_hidden = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = (d_hidden @ self.hidden.T).astype(self.filters.dtype)
        d_filters = np.zeros_like(self.filters)
        for shift in range(FILTER_BYTES):
            tokens = np.take_along_axis(chunks, max_positions + shift, axis=1)
            np.add.at(
                d_filters[shift].ravel(),
                (tokens * n_filters + np.arange(n_filters)).ravel(),
                d_pooled.ravel(),
            )
        return (
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_logits,
            d_logits.sum(keepdims=True),
        )


def _fit_network(
    batches: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> ByteConvNet:
    """Minimise cross-entropy with Adam, taking one step per batch of chunks and labels."""
    n_filters, n_hidden = 32, 32
    network = ByteConvNet(
        filters=rng.normal(0, 0.1, (FILTER_BYTES, _ECHO + 1, n_filters)).astype(
            np.float32
        ),
        hidden=rng.normal(0, n_filters**-0.5, (n_filters, n_hidden)),
        hidden_bias=np.full(n_hidden, 0.1),
        output=np.zeros(n_hidden),
        output_bias=np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in enumerate(zip(batches, labels), 1):
        learning_rate = 0.01 * min(1.0, 2 * (1 - step / (len(batches) + 1)))
        for weights, gradient, m, v in zip(
            network, network.gradients(*batch), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return network


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    steps: int = 800,
    seed: int = 0,
) -> ByteConvNet:
    """Train a classifier to predict `labels.quality` (0 or 1) from `documents.text`, joined on `doc_id`.

    Training uses a hash-based sample of at most `max_documents` labelled documents. Each step takes a mini-batch of
    them, with a few random chunks from anywhere in each text. Chunks are sampled on the executors, so the driver holds
    16 KiB per step regardless of text length. Null ids and other label values are ignored. For duplicate ids, the
    lowest label and only one of the texts are used. Without any labels, the network scores everything 0.5.
    """

    @F.arrow_udf("binary")
    def sample_chunks(
        texts: pa.Array, doc_indices: pa.Array, n_draws: pa.Array
    ) -> pa.Array:
        samples = []
        for row, (doc_idx, size) in enumerate(
            zip(doc_indices.to_pylist(), n_draws.to_pylist())
        ):
            chunks = ByteChunks(texts[row : row + 1])
            chunk_idx = np.random.default_rng([seed, doc_idx]).integers(
                chunks.counts[0], size=size
            )
            samples.append(chunks.take(np.zeros(size, int), chunk_idx).tobytes())
        return pa.array(samples, pa.binary())

    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_documents)
        .toArrow()
    )
    rng = np.random.default_rng(seed)
    targets = sampled_labels["quality"].to_numpy()
    if not len(targets):
        return _fit_network(targets, targets, rng)

    # Oversample the minority class without fully balancing the classes.
    sample_weights = np.bincount(targets)[targets] ** -0.5
    sample_idx = rng.choice(
        len(targets),
        steps * _DOCUMENTS_PER_STEP,
        p=sample_weights / sample_weights.sum(),
    )
    n_draws = np.bincount(sample_idx, minlength=len(targets)) * _CHUNKS_PER_VISIT
    draw_counts = pa.table(
        {
            "doc_id": sampled_labels["doc_id"],
            "number": np.arange(len(targets)),
            "n_draws": n_draws,
        }
    )
    sampled_chunks = (
        documents.select("doc_id", "text")
        .join(
            F.broadcast(
                documents.sparkSession.createDataFrame(draw_counts.filter(n_draws > 0))
            ),
            "doc_id",
        )
        .select("number", sample_chunks("text", "number", "n_draws").alias("chunks"))
        .groupBy("number")
        .agg(F.min("chunks"))
        .collect()
    )
    batches = np.empty((len(sample_idx), _CHUNKS_PER_VISIT, CHUNK_BYTES), np.int16)
    chunks_by_document = np.frombuffer(
        b"".join(chunks for _, chunks in sorted(sampled_chunks)), np.int16
    )
    batches[np.argsort(sample_idx, kind="stable")] = chunks_by_document.reshape(
        batches.shape
    )
    return _fit_network(
        batches.reshape(steps, -1, CHUNK_BYTES),
        targets[sample_idx].reshape(steps, -1),
        rng,
    )


def score_quality(documents: DataFrame, network: ByteConvNet) -> DataFrame:
    """Add `score`, the probability of label 1 given the full `text`, and `predicted`, which is 1 if `score` >= 0.5.

    Null and empty texts are both scored as one chunk of padding. Identical texts get identical scores. Existing `score`
    and `predicted` columns are replaced. All other columns pass through unchanged, including nulls.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_byte_size(texts):
                yield pa.array(network.score(texts[rows]))

    return documents.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def classify_with_holdout(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on two thirds of the labels and score all documents. `held_out` marks the third left for testing."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    network = train_quality_classifier(documents, labels.where(~held_out))
    return score_quality(documents, network).withColumn("held_out", held_out)


SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "lower",
    "upper",
    "other_letter",
    "digit",
    "punctuation",
    "other",
)
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the quality rules. Distances range from 0 (identical histograms) to 1 (disjoint histograms)."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.3
    max_word_distance: float = 0.15
    # Below these sample sizes, a histogram is too noisy to justify rejecting a document.
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 40


def _character_class(character: str) -> str:
    if character in " \t\n\v\f\r":
        return "space"
    if character in SYMBOLS:
        return "symbol"
    category = unicodedata.category(character)
    class_by_major_category = {
        "L": "other_letter",
        "M": "other_letter",
        "N": "digit",
        "P": "punctuation",
    }
    return {"Ll": "lower", "Lu": "upper"}.get(category) or class_by_major_category.get(
        category[0], "other"
    )


def _count_table(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    """Build a contingency table that counts each (row index, column index) pair."""
    return np.bincount(
        rows * n_columns + columns, minlength=n_rows * n_columns
    ).reshape(n_rows, n_columns)


def _count_character_classes(texts: pa.Array, batch_chars: int = 1 << 20) -> np.ndarray:
    """Count the characters of each class per text, processing `batch_chars` characters at a time."""
    characters = str(text_bytes(texts)[0], "utf-8")
    offsets = np.append(0, np.cumsum(pc.utf8_length(texts).fill_null(0).to_numpy()))
    counts = np.zeros((len(texts), len(CHARACTER_CLASSES)), np.int64)
    for start in range(0, len(characters), batch_chars):
        code_points = np.frombuffer(
            characters[start : start + batch_chars].encode("utf-32-le"), "<i4"
        )
        present = np.flatnonzero(np.bincount(code_points))
        classes = np.zeros(code_points.max() + 1, np.uint8)
        classes[present] = [
            CHARACTER_CLASSES.index(_character_class(chr(code_point)))
            for code_point in present
        ]
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets, start, start + batch_chars))
        )
        counts += _count_table(text_idx, classes[code_points], *counts.shape)
    return counts


class _TextProfile:
    """Word, character class and repetition statistics for a batch of texts, plus which texts fail the base rules.

    An n-gram can repeat anywhere in its text, so all the words of a text are held in memory as integer ids.
    """

    def __init__(self, texts: pa.Array, limits: QualityLimits) -> None:
        vocabulary, self.words, self.text_of_word = split_words(texts)
        self.vocabulary = pc.utf8_lower(vocabulary)
        self.n_words = np.bincount(self.text_of_word, minlength=len(texts))
        self.char_counts = _count_character_classes(texts)

        self.n_repeat_words = np.bincount(
            self.text_of_word[self._in_repeated_window()], minlength=len(texts)
        )
        too_repetitive = (
            100 * self.n_repeat_words > limits.max_repeat_percent * self.n_words
        )
        self.base_failed = (self.n_words < limits.min_words) | too_repetitive

    def _in_repeated_window(self) -> np.ndarray:
        """Return a mask of the words in any n-gram of `_REPEAT_WINDOW` words that occurs more than once in its text.

        N-grams get collision-free ids by prefix doubling: each pair of adjacent n-gram ids is dictionary-encoded into
        one 2n-gram id. Unigram ids include the text index, so n-grams never match across texts.
        """
        high = self.text_of_word
        low = self.words
        width = 1
        while True:
            ngram_ids = (
                pa.array(high.astype(np.int64) << 32 | low)
                .dictionary_encode()
                .indices.to_numpy()
            )
            if width == _REPEAT_WINDOW:
                break
            high = ngram_ids[:-width]
            low = ngram_ids[width:]
            width = 2 * width
        starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        is_repeat = np.zeros(len(self.words), bool)
        for shift in range(_REPEAT_WINDOW):
            is_repeat[starts + shift] = True
        return is_repeat


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of counts and the reference distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((probs + reference) / 2)
            - (entropy(probs) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def build_language_references(
    documents: DataFrame,
    limits: QualityLimits = QualityLimits(),
    n_common_words: int = 16,
    min_chars: int = 2000,
) -> DataFrame:
    """Compute character class and word distributions per `lang` over all documents that pass the base rules.

    Returns one row per language with `n_chars` >= `min_chars`. `char_shares` is ordered like `CHARACTER_CLASSES`.
    `common_words` lists the most frequent alphabetic words. `word_shares` holds their relative frequencies, followed by
    one entry for all other words.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                char_counts, n_words, word_counts = 0, 0, []
                for rows in slice_by_byte_size(texts):
                    profile = _TextProfile(texts[rows], limits)
                    passed = ~profile.base_failed
                    char_counts += profile.char_counts[passed].sum(axis=0)
                    n_words += profile.n_words[passed].sum()
                    counts = np.bincount(
                        profile.words[passed[profile.text_of_word]],
                        minlength=len(profile.vocabulary),
                    )
                    is_candidate = pc.and_(
                        pc.utf8_is_alpha(profile.vocabulary), counts > 0
                    )
                    word_counts.append(
                        pa.table({"term": profile.vocabulary, "n": counts}).filter(
                            is_candidate
                        )
                    )
                words = (
                    pa.concat_tables(word_counts)
                    .group_by("term", use_threads=False)
                    .aggregate([("n", "sum")])
                )
                for kind, terms, totals in (
                    ("class", CHARACTER_CLASSES, char_counts),
                    ("total", ["words"], [n_words]),
                    (
                        "word",
                        words["term"].combine_chunks(),
                        words["n_sum"].combine_chunks(),
                    ),
                ):
                    keys = {
                        "lang": pa.repeat(lang, len(terms)),
                        "kind": pa.repeat(kind, len(terms)),
                    }
                    yield pa.record_batch({**keys, "term": terms, "n": totals})

    frequency_window = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "term")
    top_terms = materialize(
        documents.where(F.col("lang").isNotNull())
        .select("lang", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(count_terms, "lang string, kind string, term string, n long")
        .groupBy("lang", "kind", "term")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") <= max(n_common_words, len(CHARACTER_CLASSES)))
    )
    is_class = F.col("kind") == "class"
    is_common_word = (F.col("kind") == "word") & (F.col("rank") <= n_common_words)
    class_position = F.array_position(
        F.lit(list(CHARACTER_CLASSES)), F.col("term")
    ).alias("number")
    word_shares = F.transform("words.n", lambda n: n / F.col("n_words"))
    other_share = F.greatest(
        1 - F.aggregate(word_shares, F.lit(0.0), lambda acc, share: acc + share),
        F.lit(0.0),
    )
    return materialize(
        top_terms.groupBy("lang")
        .agg(
            F.sum(F.when(is_class, F.col("n"))).alias("n_chars"),
            F.sum(F.when(F.col("kind") == "total", F.col("n"))).alias("n_words"),
            F.sort_array(
                F.collect_list(F.when(is_class, F.struct(class_position, "n")))
            ).alias("classes"),
            F.sort_array(
                F.collect_list(F.when(is_common_word, F.struct("rank", "term", "n")))
            ).alias("words"),
        )
        .where(F.col("n_chars") >= min_chars)
        .select(
            "lang",
            "n_chars",
            F.transform("classes.n", lambda n: n / F.col("n_chars")).alias(
                "char_shares"
            ),
            F.col("words.term").alias("common_words"),
            F.array_append(word_shares, other_share).alias("word_shares"),
        )
    )


_QUALITY_RESULT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "char_distance": "double",
    "word_distance": "double",
}


def _evaluate_texts(
    texts: pa.Array,
    lang_references: pa.StructArray,
    fallbacks: tuple[dict, ...],
    limits: QualityLimits,
) -> pa.StructArray:
    profile = _TextProfile(texts, limits)
    n_chars = profile.char_counts.sum(axis=1)

    # Compare each text with the reference for its language if there is one, otherwise with the nearest fallback.
    lang_ids = (
        pc.struct_field(lang_references, "lang")
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    comparisons = []
    for lang_id, first_row in zip(*np.unique(lang_ids, return_index=True)):
        lang_mask, references = lang_ids == lang_id, (
            fallbacks if lang_id < 0 else [lang_references[first_row].as_py()]
        )
        comparisons += [(lang_mask, reference) for reference in references]

    char_distance, word_distance, word_bins = np.full((3, len(texts)), np.nan)
    for lang_mask, reference in comparisons:
        char_shares = np.array(reference["char_shares"])
        word_shares = np.array(reference["word_shares"])
        n_bins = len(word_shares)
        bins = pc.index_in(
            profile.vocabulary,
            pa.array(reference["common_words"], profile.vocabulary.type),
        )
        bins = bins.fill_null(n_bins - 1).to_numpy()[profile.words]
        char_js = jensen_shannon(profile.char_counts, char_shares)
        word_js = jensen_shannon(
            _count_table(profile.text_of_word, bins, len(texts), n_bins), word_shares
        )
        closer = (
            lang_mask
            & (profile.n_words > 0)
            & ~(char_distance + word_distance <= char_js + word_js)
        )
        char_distance[closer], word_distance[closer], word_bins[closer] = (
            char_js[closer],
            word_js[closer],
            n_bins,
        )

    def diverges(
        distance: np.ndarray,
        limit: float,
        n: np.ndarray,
        min_n: int,
        n_bins: np.ndarray | int,
    ) -> np.ndarray:
        """Flag distances over the limit, allowing twice the expected squared distance of a size-n reference sample."""
        sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(n, 1))
        return (n >= min_n) & (distance**2 > limit**2 + 2 * sampling_noise)

    is_char_outlier = diverges(
        char_distance,
        limits.max_char_distance,
        n_chars,
        limits.min_chars_to_compare,
        len(CHARACTER_CLASSES),
    )
    is_word_outlier = diverges(
        word_distance,
        limits.max_word_distance,
        profile.n_words,
        limits.min_words_to_compare,
        word_bins,
    )
    all_lines = (
        text.split(b"\n")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    )
    non_blank_lines = ([line for line in lines if line.strip()] for lines in all_lines)
    columns = {
        "n_words": profile.n_words,
        "word_chars": n_chars
        - profile.char_counts[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": profile.char_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": profile.n_repeat_words,
        "base_failed": profile.base_failed,
        "kept": ~(profile.base_failed | is_char_outlier | is_word_outlier),
        "char_distance": pa.array(char_distance, mask=np.isnan(char_distance)),
        "word_distance": pa.array(word_distance, mask=np.isnan(word_distance)),
    }
    return pa.record_batch(columns).to_struct_array()


def apply_quality_rules(
    documents: DataFrame,
    references: DataFrame,
    limits: QualityLimits = QualityLimits(),
    page_size: int = 1000,
) -> DataFrame:
    """Add quality metrics for each full `text`, and flag those that pass the base rules and match their language.

    - `n_words`, `word_chars`, `n_symbols`: counts of words (split on ASCII whitespace), their code points, and code
      points in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in an 8-gram that occurs more than once in the text.
    - `base_failed`: too few words, or too many repeated ones.
    - `char_distance`, `word_distance`: Jensen-Shannon distances from the reference for `lang`. If `lang` is null or has
      no reference, the nearest reference is used, with ties going to the language with more characters. If the text has
      no words or there are no references, both are null and never cause a rejection.
    - `kept`: not `base_failed`, and neither distance exceeds its limit by more than the sampling noise at this length.

    Null and empty texts have no words and fail. Identical rows get identical results. Existing columns with these names
    are replaced, and all others pass through. Tasks get `page_size` references at a time, which does not affect results.
    """

    def build_result_column(fallbacks: tuple[dict, ...]) -> Column:
        @F.arrow_udf(
            ", ".join(
                f"{name} {data_type}"
                for name, data_type in _QUALITY_RESULT_FIELDS.items()
            )
        )
        def evaluate(texts: pa.Array, refs: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _evaluate_texts(texts[rows], refs[rows], fallbacks, limits)
                    for rows in slice_by_byte_size(texts)
                ]
            )

        return evaluate_once(evaluate(F.make_valid_utf8("document.text"), "reference"))

    def total_distance(result_col: str) -> Column:
        return F.col(f"{result_col}.char_distance") + F.col(
            f"{result_col}.word_distance"
        )

    refs_by_size = references.orderBy(F.desc("n_chars"), "lang").toLocalIterator()
    pages = batched((row.asDict() for row in refs_by_size), page_size)
    lang = F.col("lang").cast("string").alias("lang")
    input_df = documents.drop(*_QUALITY_RESULT_FIELDS)
    refs_df = references.select(
        lang,
        F.struct("lang", "char_shares", "common_words", "word_shares").alias(
            "reference"
        ),
    )
    joined_df = skew_aware_join(
        input_df.select(lang, F.struct("*").alias("document")), refs_df, "lang", "left"
    )
    evaluated_df = joined_df.withColumn("verdict", build_result_column(next(pages, ())))
    unmatched_df = None
    for page in pages:
        unmatched_df = (
            evaluated_df.where(F.isnull("reference"))
            if unmatched_df is None
            else unmatched_df
        )
        closest = F.when(
            total_distance("rival") < total_distance("verdict"), F.col("rival")
        ).otherwise(F.col("verdict"))
        candidate_df = unmatched_df.withColumn("rival", build_result_column(page))
        unmatched_df = materialize(
            candidate_df.withColumn("verdict", closest).drop("rival")
        )
    if unmatched_df is not None:
        evaluated_df = evaluated_df.where(F.isnotnull("reference")).union(unmatched_df)
    return evaluated_df.select("document.*", "verdict.*")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with a network trained on part of the dataset's labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return classify_with_holdout(documents, labels).select(
        "doc_id", "held_out", "score", "predicted"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document against the base rules and the reference distributions for its language."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return apply_quality_rules(documents, build_language_references(documents)).select(
        "doc_id", *_QUALITY_RESULT_FIELDS
    )
