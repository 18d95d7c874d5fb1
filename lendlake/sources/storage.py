"""Path and text file utilities for any Spark-supported file system: local, HDFS or object store."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Markers, staging directories and checksums that Spark's writers create alongside data files.
_WRITER_ARTIFACT_PATTERNS = (
    "_SUCCESS",
    "_temporary",
    "__magic*",
    ".spark-staging-*",
    ".*.crc",
)


def join(base_path: str, *parts: str) -> str:
    """Join path components, preserving a URI scheme such as ``s3a://``."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def validate_overwrite_target(
    spark: SparkSession, path: str, patterns: Sequence[str]
) -> None:
    """Raise if ``path`` contains anything but writer artifacts and output matching ``patterns``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    allowed_glob = "{" + ",".join([*patterns, *_WRITER_ARTIFACT_PATTERNS]) + "}"
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
    _, glob_path = get_filesystem_and_path(spark, join(escaped_path, allowed_glob))
    if len(fs.globStatus(glob_path) or ()) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds other files than this output, so it is not replaced"
        )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme and authority, for non-Spark readers."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
