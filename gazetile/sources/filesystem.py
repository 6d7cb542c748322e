"""Hadoop FileSystem helpers for file operations other than reading and writing tables."""

from __future__ import annotations

import datetime
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from gazetile.session import new_scratch_path


class StoragePath:
    """A file or directory on any file system that the Spark session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, in the form Spark uses to report input files."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_at(self) -> datetime.datetime:
        milliseconds = self._fs.getFileStatus(self._path).getModificationTime()
        return datetime.datetime.fromtimestamp(milliseconds / 1000, datetime.UTC)

    def move_to(self, path: str) -> None:
        """Move the file or directory to `path`, which must not already exist."""
        target = StoragePath(self._spark, path)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}.")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job in the meantime.")


def storage_in_task(location: str) -> tuple[FileSystem, str]:
    """Resolve `str(StoragePath)` to a PyArrow file system and path, since Python workers cannot call Hadoop."""
    scheme, _, path = location.partition(":")
    return FileSystem.from_uri(
        path if scheme == "file" else f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark treats every input path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory path in shared scratch space and delete the directory on exit."""
    temp_dir = new_scratch_path(spark, label)
    try:
        yield temp_dir
    finally:
        temp_path = StoragePath(spark, temp_dir)
        temp_path._fs.delete(temp_path._path, True)
