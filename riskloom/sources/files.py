"""Directory utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker_path)


def is_same_folder(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (_get_filesystem_and_path(spark, location) for location in (left, right))
    return len({fs.makeQualified(path).toString() for fs, path in resolved}) == 1


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the process exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
