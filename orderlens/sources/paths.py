"""Path utilities for any file system that Spark can access."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import SparkSession


def child_path(folder: str, name: str) -> str:
    """Return the path of the entry `name` directly under `folder`.

    Names can come from data, so characters that could allow path traversal, act as wildcards or
    make Spark treat the entry as hidden are percent-encoded.
    """
    if not folder or not name:
        raise ValueError("A path needs both a folder and a name")
    encoded = re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
    )
    return f"{str(folder).rstrip('/')}/{encoded}"


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of `location`, without scheme or host."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create a new, empty file."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy `source` to `target`, overwriting any existing file. Fail if `target` is a folder."""
    source_fs, source_path = _get_filesystem_and_path(spark, source)
    target_fs, target_path = _get_filesystem_and_path(spark, target)
    if target_fs.getScheme() == "file":
        # Skip the hidden checksum file, which would make the copy unreadable once it is edited.
        target_fs = target_fs.getRawFileSystem()
    output_stream = target_fs.create(target_path, True)
    io_utils = spark._jvm.org.apache.hadoop.io.IOUtils
    io_utils.copyBytes(
        source_fs.open(source_path), output_stream, target_fs.getConf(), True
    )


def remove_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch folder created by this application for deletion on exit."""
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.deleteOnExit(path)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
