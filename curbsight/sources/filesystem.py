"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Matches the part files produced by Spark's text writer.
TEXT_PART_GLOB = "part-*.txt"
_MAX_CONCURRENT_RENAMES = 64


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._made = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rsplit("/", 1)[-1]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    fs, path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def create(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename_part_files(spark: SparkSession, folder: str, extension: str) -> None:
    """Concurrently rename the text part files in ``folder`` to use ``extension``."""

    def rename(part_file: str) -> None:
        fs, path = _get_fs_and_path(spark, part_file)
        if not fs.rename(
            path,
            _get_fs_and_path(spark, f"{part_file.removesuffix('txt')}{extension}")[1],
        ):
            raise OSError(f"could not rename {part_file}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, glob(spark, folder, TEXT_PART_GLOB)))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
