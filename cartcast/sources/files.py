"""Helpers for directories and small metadata files on any Hadoop file system: local disk, HDFS or object storage."""

import json
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Long item list strings repeat across clicks, but few of them fit in Parquet's default 1 MiB dictionary page.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(32 * 2**20),
}


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths of directories and non-empty files that match a glob, in reverse name order.

    Empty files are left behind by interrupted writes, so they are skipped.
    """
    fs, path = locate(spark, pattern)
    for status in reversed(fs.globStatus(path) or ()):
        if status.isDirectory() or status.getLen():
            yield status.getPath().toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any directory or non-empty file matches ``pattern``."""
    return any(glob_paths(spark, pattern))


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write ``value`` to a single JSON file."""
    fs, path = locate(spark, location)
    stream = fs.create(path)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a single JSON file."""
    fs, path = locate(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
