"""File system helpers that work on any storage Spark supports."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Parquet v2 pages delta-encode integers, such as increasing keys.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, in the format used by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file, or a folder whose first data file is CSV."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            return ".csv" in name.lower()
    return False


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List folders under ``parent`` that match a glob and have a ``_SUCCESS`` marker, as sorted relative paths."""
    fs, marker_glob = _get_fs_and_path(
        spark, f"{escape_glob(parent)}/{pattern}/_SUCCESS"
    )
    split_paths = (
        marker.getPath().toString().split("/")
        for marker in fs.globStatus(marker_glob) or ()
    )
    return sorted(
        "/".join(parts[-pattern.count("/") - 2 : -1]) for parts in split_paths
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
