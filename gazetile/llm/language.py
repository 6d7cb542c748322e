"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear support vector machines (SVMs) on hashed byte n-grams. Families are classified one-vs-rest.
Languages within a family are similar, so they use one-vs-one classifiers that each learn only what separates one pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.llm.batches import text_bytes, slice_by_byte_size
from gazetile.operators.skew import skew_aware_join
from gazetile.session import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_PIECE_BYTES = 1 << 19
_LETTER_PATTERN = r"\p{L}"
# Maps ASCII digits, punctuation and control characters to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of all its hashed byte 1- to 4-grams.

    N-grams are counted in chunks, each in the chunk where it ends, so a long text needs only a few times its own size
    in memory.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    data, offsets = text_bytes(padded)
    data = _BYTE_NORMALIZATION_TABLE[data]
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    keep_mask[offsets[:-1]] = True
    row_bases = np.arange(len(texts), dtype=np.int32) << _FEATURE_BITS

    counts = np.zeros(len(texts) * _N_FEATURES, np.float32)
    bases = np.empty(0, np.int32)
    window = np.empty(0, np.uint32)
    for start in range(0, len(data), _PIECE_BYTES):
        chunk = slice(start, start + _PIECE_BYTES)
        chunk_bases = np.repeat(
            row_bases, np.diff(np.clip(offsets, chunk.start, chunk.stop))
        )[keep_mask[chunk]]
        bases = np.append(bases[1 - _MAX_NGRAM_LENGTH :], chunk_bases)
        ngrams = window = np.append(
            window[1 - _MAX_NGRAM_LENGTH :], data[chunk][keep_mask[chunk]]
        )
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            buckets = bases[: len(ngrams)] | (
                (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
            ).view(np.int32)
            is_counted = bases[: len(ngrams)] == bases[length - 1 :]
            is_counted[: max(len(ngrams) - len(chunk_bases), 0)] = False
            counts += np.bincount(buckets[is_counted], minlength=len(counts))
            ngrams = ngrams[:-1] << 8 | window[length:]
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _fit_svm(
    features: np.ndarray,
    is_positive: np.ndarray,
    cost: float = 10.0,
    max_epochs: int = 30,
) -> np.ndarray:
    """Fit linear SVM weights by minimising the regularised hinge loss with dual coordinate descent (Hsieh et al., 2008).

    Rows are unit vectors, so the optimal step for each coordinate is just its gradient. The frequency of spaces is
    roughly constant across texts and acts as the bias term.
    """
    labels = np.where(is_positive, 1.0, -1.0).tolist()
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row in rng.permutation(len(features)).tolist():
            gradient = labels[row] * float(features[row] @ weights) - 1
            if step := min(max(duals[row] - gradient, 0.0), cost) - duals[row]:
                duals[row] += step
                weights += step * labels[row] * features[row]
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return weights


class FamilyClassifier(NamedTuple):
    """One-vs-rest weights for a family, and one-vs-one weights per language pair (the first language is positive)."""

    name: str
    languages: list[str]
    weights: np.ndarray
    pair_weights: dict[tuple[int, int], np.ndarray]


def train_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_documents: int = 4000,
) -> list[FamilyClassifier]:
    """Train a model to predict `lang` from `text` on a language-balanced sample of up to `max_documents` full texts.

    Rows with a null language or no letters are excluded, and duplicate texts count once. Sampling is based on a hash of
    the text, so it does not depend on other columns.
    """

    @F.arrow_udf("binary")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_byte_size(texts, 1 << 18):
                yield pa.array(
                    [
                        row.tobytes()
                        for row in extract_ngram_features(texts[rows]).astype(
                            np.float16
                        )
                    ],
                    pa.binary(),
                )

    eligible = documents.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    eligible = eligible.select("lang", "text", F.xxhash64("text").alias("text_hash"))
    candidates = materialize(eligible.select("lang", "text_hash").distinct())

    # A uniform value times the language's row count approximates the row's rank within that language, so taking the
    # lowest ranks gives a balanced sample.
    rank = F.shiftrightunsigned("text_hash", 11) / float(1 << 53) * F.col("count")
    with_counts = skew_aware_join(
        candidates, candidates.groupBy("lang").count(), "lang"
    )
    sample_keys = (
        with_counts.orderBy(rank, "lang")
        .limit(max_documents)
        .select("lang", "text_hash")
    )
    sample = (
        eligible.join(F.broadcast(sample_keys), ["lang", "text_hash"])
        .dropDuplicates(["lang", "text_hash"])
        .select(
            "lang",
            "text_hash",
            extract_features(F.make_valid_utf8("text")).alias("features"),
        )
        .collect()
    )
    sample.sort()
    features = np.frombuffer(b"".join(row.features for row in sample), np.float16)
    features = features.reshape(-1, _N_FEATURES).astype(np.float32)

    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    langs = np.array([row.lang for row in sample], object)
    family_labels = np.array([family_by_lang.get(lang, lang) for lang in langs], object)
    model = []
    for name in sorted(set(family_labels)):
        members = sorted(set(langs[family_labels == name]))
        pair_weights = {}
        for first, second in combinations(range(len(members)), 2):
            pair_mask = (langs == members[first]) | (langs == members[second])
            pair_weights[first, second] = _fit_svm(
                features[pair_mask], langs[pair_mask] == members[first]
            )
        model.append(
            FamilyClassifier(
                name, members, _fit_svm(features, family_labels == name), pair_weights
            )
        )
    return model


def _predict(
    model: list[FamilyClassifier], texts: pa.Array, has_letter: np.ndarray
) -> pa.StructArray:
    """Predict the family by largest margin, then the language by one-vs-one voting.

    Tied votes go to the language with the highest minimum pairwise probability.
    """
    langs, family_names = np.full((2, len(texts)), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model:
        features = extract_ngram_features(texts).astype(np.float64)
        margins = features @ np.column_stack([family.weights for family in model])
        family_score = 1 / np.exp(
            2 * (margins - margins.max(axis=1, keepdims=True))
        ).sum(axis=1)
        for family_index, family in enumerate(model):
            rows = np.flatnonzero(has_letter & (margins.argmax(axis=1) == family_index))
            family_features = features[rows]
            votes = np.zeros((len(rows), len(family.languages)))
            min_probability = np.ones_like(votes)
            for (first, second), weights in family.pair_weights.items():
                probability = 0.5 + 0.5 * np.tanh(2 * family_features @ weights)
                votes[:, first] += probability >= 0.5
                votes[:, second] += probability < 0.5
                min_probability[:, first] = np.minimum(
                    min_probability[:, first], probability
                )
                min_probability[:, second] = np.minimum(
                    min_probability[:, second], 1 - probability
                )
            lang_indices = (votes + min_probability / 2).argmax(axis=1)
            langs[rows], family_names[rows] = (
                np.array(family.languages, object)[lang_indices],
                family.name,
            )
            scores[rows] = (
                family_score[rows] * min_probability[np.arange(len(rows)), lang_indices]
            )
    return pa.record_batch(
        {"lang_pred": langs, "family": family_names, "score": scores.round(9)}
    ).to_struct_array()


def identify_languages(
    documents: DataFrame, model: list[FamilyClassifier]
) -> DataFrame:
    """Add `lang_pred`, its `family`, and a confidence `score` in [0, 1] that increases with the margins of both stages.

    Predictions depend only on the full `text`, so identical texts get identical results. A text that is null or has no
    letters gets `und` with score 0, as does every text if the model is empty. Exact ties are broken alphabetically.
    Existing columns with these three names are replaced; all others pass through unchanged, including nulls.
    """

    @F.arrow_udf("lang_pred string, family string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        letter_mask = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        return pa.concat_arrays(
            [
                _predict(model, texts[rows], letter_mask[rows])
                for rows in slice_by_byte_size(texts, 1 << 18)
            ]
        )

    prediction = predict(
        F.make_valid_utf8("text"), F.col("text").rlike(_LETTER_PATTERN)
    )
    return documents.drop("lang_pred", "family", "score").select(
        "*", F.inline(F.array(prediction))
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on an 80% split; `held_out` marks the remaining 20%."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.where(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )
