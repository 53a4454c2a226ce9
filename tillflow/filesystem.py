"""Hadoop FileSystem helpers for operations missing from the DataFrame API, on any storage the session can access."""

from __future__ import annotations

import bisect
import contextlib
import re

from pyspark.sql import SparkSession

# Entries in a Spark output directory: data files, partition directories, and hidden metadata or staging files.
_OUTPUT_ENTRY_PATTERN = re.compile(r"part-|\w+=|_|\.spark-staging|\..*\.crc$")


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that tables and readers resolve it consistently."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate in the JVM with one Py4J call; iterating from Python would take several per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def count_numbered_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries named 0, 1, 2, ... using O(log n) existence checks instead of a directory listing."""
    bound = 1
    while exists(spark, f"{folder}/{bound - 1}"):
        bound *= 2
    return bisect.bisect(
        range(bound - 1),
        False,
        bound // 2,
        key=lambda i: not exists(spark, f"{folder}/{i}"),
    )


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but previous Spark output, so that a mistyped path is not overwritten."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    names = [entry.rpartition("/")[2] for entry in glob(spark, f"{path}/*")]
    if filesystem.isFile(hadoop_path) or not all(
        map(_OUTPUT_ENTRY_PATTERN.match, names)
    ):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it is not replaced"
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by renaming a temporary file, so that readers never see a partial write."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = filesystem.create(temp_path, True)
    stream.write(text.encode())
    stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
