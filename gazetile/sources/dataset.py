"""Streaming reader for input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazetile import schemas
from gazetile.sources.filesystem import StoragePath, literal_glob


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a streaming DataFrame."""
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = StoragePath(spark, path)
    if source.is_file():
        # The file stream source accepts a directory or glob but not a file path, so match the file with a glob.
        parent_dir, _, file_name = literal_glob(str(source)).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)
