"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop file systems, so they accept every path that Spark accepts.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Yield the names in ``folder`` that match a glob, descending, or nothing if it is missing."""
    file_system, path = resolve_path(spark, f"{folder}/{pattern}")
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(path) or [])
    )


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any name in ``folder`` matches the glob ``pattern``."""
    return any(list_names_descending(spark, folder, pattern))


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fail if it already exists."""
    file_system, marker = resolve_path(spark, path)
    file_system.create(marker, False).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing regular file."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def build_suffix_glob(suffixes: Iterable[str]) -> str:
    """Build a glob for names that end in any of ``suffixes``, escaping special characters."""
    escaped = [re.sub(r"([\\*?\[\]{},])", r"\\\1", suffix) for suffix in suffixes]
    if isinstance(suffixes, str) or not escaped:
        raise ValueError(f"expected a list of one or more suffixes, got {suffixes!r}")
    return "*{" + ",".join(escaped) + "}"


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every executor."""
    return resolve_path(spark, path)[1].toUri().toASCIIString()


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` and return its URI. Fail if it exists and is not empty."""
    file_system, folder = resolve_path(spark, path)
    file_system.mkdirs(folder)
    if len(file_system.listStatus(folder)):
        raise FileExistsError(f"{path} is not empty")
    return to_uri(spark, path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create the folder ``path``, which must not exist yet, and delete it on exit."""
    file_system, folder = resolve_path(spark, path)
    if file_system.exists(folder):
        raise FileExistsError(path)
    file_system.mkdirs(folder)
    try:
        yield
    finally:
        file_system.delete(folder, True)
