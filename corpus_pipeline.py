"""Convert a raw corpus to token ids: filter by quality, deduplicate lines and documents, mix sources, and tokenize.

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER

The dataset folder contains `documents.parquet` and `labels.parquet`; TOKENIZER_DIR points to the BPE rank file's folder.
Each stage reads the previous stage's full output and writes its result as Parquet before the next one starts. All
stages but the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.functions import named
from gazetile.llm.jaccard import drop_near_duplicates
from gazetile.llm.line_dedup import remove_repeated_chunks
from gazetile.llm.mixing import mix_sources
from gazetile.llm.quality import classify_with_holdout
from gazetile.llm.tokens import encode_and_decode_bpe
from gazetile.session import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects. Null text is scored as empty; with no labels, all documents are kept."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = classify_with_holdout(
        docs.select("doc_id", "text", F.struct("*").alias("document")), labels
    )
    return scored.where(F.col("predicted") == 1).select("document.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen chunks of lines, recompute `n_chars`, and drop documents that become blank.

    Documents with no lines removed, including null and empty ones, pass through unchanged.
    """
    passthrough = F.struct(*map(named, docs.drop("text").columns))
    cleaned = remove_repeated_chunks(
        docs.select("doc_id", "text", passthrough.alias("others"))
    )
    is_changed = F.col("n_lines_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered = cleaned.where(~is_changed | F.col("text").rlike(r"\S"))
    return filtered.select(*(columns[name].alias(name) for name in docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group and deduplicate repeated rows. Texts with no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, percent=75)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, null included, to cyclic weights 3, 1, 2. A document keeps its id and appears at most twice."""
    mix_input = docs.select("doc_id", "source", "text", F.struct("*").alias("original"))
    return mix_sources(
        mix_input, weights=(3, 1, 2), total_share=1.5, max_rate=2.0
    ).select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and check the decoding round trip. Null text yields no token ids."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    text_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return encode_and_decode_bpe(
        docs.select("doc_id", "source", "text", text_sha256), ranks_path
    ).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trip_ok"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents. Each writes a folder under `output_dir` (default: a scratch path)."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a raw corpus into token ids.")
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.dataset, arguments.output)
