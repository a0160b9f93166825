"""File system helpers built on the Hadoop FileSystem API, so they work with any cluster storage."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders matching a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Atomically create an empty marker file in `folder`."""
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{marker}")
    fs.create(hadoop_path).close()


def list_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of `parent`."""
    fs, hadoop_path = _resolve_path(spark, parent)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def list_marked_folders(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the names of the immediate subfolders of `parent` that contain the marker file."""
    fs, pattern = _resolve_path(spark, f"{escape_glob(parent)}/*/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def move_own_folder(spark: SparkSession, folder: str, destination: str) -> None:
    """Move a folder that the caller created during this run. The parent of `destination` must exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.rename(hadoop_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"could not move {folder} to {destination}")


def remove_own_files(spark: SparkSession, folder: str, uris: Iterable[str]) -> None:
    """Delete the given files from a folder that the caller created and populated during this run."""
    fs = _resolve_path(spark, folder)[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    uri_class = spark._jvm.java.net.URI
    for uri in uris:
        fs.delete(path_class(uri_class(uri)), False)
