"""Queries that inspect and preprocess feature files and bundles before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetile.analytics.audits import count_dropped_files
from gazetile.functions import properties
from gazetile.operators.features import extract_json
from gazetile.plans import ingest, release
from gazetile.schemas import INPUT_SCHEMAS
from gazetile.session import materialize, new_scratch_path
from gazetile.sources.bundles import unpack
from gazetile.sources.filesystem import working_folder
from gazetile.sources.store import TableStore

EXTRACTED_FIELDS = {
    "id": (f"$.properties['{properties.ID}']", "integer"),
    "name": (f"$.properties['{properties.NAME}']", "text"),
    "local_name": (
        f"$.properties['{properties.PREFERRED_NAMES.format(language='qaa')}'][0]",
        "text",
    ),
    "kind": ("$.geometry.type", "text"),
    "geometry": ("$.geometry", "json"),
}


def extract_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the id, names and geometry from each feature file by JSON path, without importing it."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    return extract_json(files, EXTRACTED_FIELDS)


def validate_feature_files(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an import. Return each file's validation status and, for duplicates, the file that takes precedence."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    return ingest.validate_files(files, output).read("verdicts")


def drop_zero_area_files(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out features with a reported area of zero. Return the path and size of the remaining files."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    ingest.drop_zero_area_files(files, output)
    return output.read("files").select(
        "path", F.octet_length("content").cast("long").alias("size_bytes")
    )


def simplify_large_files(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify feature files over 20 KiB with a tolerance of 0.0001 degrees, and return all files."""
    files = spark.read.schema(INPUT_SCHEMAS["feature_files"]).parquet(
        f"{folder}/feature_files.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    return ingest.shrink_large_files(files, output).read("files")


def select_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Select the bundles for a release from the download index, and flag whether each archive exists."""
    index = spark.read.schema(INPUT_SCHEMAS["bundle_index"]).parquet(
        f"{folder}/bundle_index.parquet"
    )
    archives = spark.read.schema(INPUT_SCHEMAS["bundle_archives"]).parquet(
        f"{folder}/bundle_archives.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    return release.get_or_create_selection(index, archives, output)


def unpack_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files from every fully readable archive."""
    archives = spark.read.schema(INPUT_SCHEMAS["bundle_archives"]).parquet(
        f"{folder}/bundle_archives.parquet"
    )
    output = TableStore(spark, new_scratch_path(spark, "output"))
    release.unpack_bundles(archives, output)
    return output.read("files").select("file_name", "path", "size_bytes", "content")


def bundle_place_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each archive, count the files dropped at each import stage and flag whether any places remain to merge."""
    archives = spark.read.schema(INPUT_SCHEMAS["bundle_archives"]).parquet(
        f"{folder}/bundle_archives.parquet"
    )
    with working_folder(spark, "unpacked") as temp_dir:
        return materialize(count_dropped_files(archives, *unpack(archives, temp_dir)))
