"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class MissingTableError(FileNotFoundError):
    """Raised when reading a table or model that has not been written yet."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted on application exit."""
    path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by :func:`make_temporary_folder`. No-op for any other path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of the files under an existing directory, recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def staged_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``target`` on success.

    ``target`` must not exist. The commit is atomic on file systems with atomic directory renames.
    """
    staging_path = posixpath.join(
        posixpath.dirname(target), f"_staging-{uuid.uuid4().hex}"
    )
    fs, source = _resolve_hadoop_path(spark, staging_path)
    destination = _resolve_hadoop_path(spark, target)[1]
    try:
        yield staging_path
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(
                f"could not commit {target}; it may have been written by another job"
            )
        # If a concurrent writer just created the target, the rename moves the source inside it.
        if exists(spark, posixpath.join(target, posixpath.basename(staging_path))):
            raise OSError(f"could not commit {target}; another job was faster")
    finally:
        fs.delete(source, True)


class FileWriter:
    """Appends text and the contents of other files to an open output stream."""

    def __init__(self, spark: SparkSession, stream: JavaObject):
        self._spark, self._stream = spark, stream

    def write(self, text: str) -> None:
        """Append the text as UTF-8."""
        self._stream.write(text.encode())

    def copy(self, path: str, skip: int = 0) -> None:
        """Append a file, skipping its first ``skip`` bytes. The data is streamed within the JVM."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        with closing(fs.open(hadoop_path)) as source:
            source.seek(skip)
            source.transferTo(self._stream)


@contextmanager
def staged_file(spark: SparkSession, target: str) -> Iterator[FileWriter]:
    """Yield a writer for a hidden staging file that replaces ``target`` on success."""
    staging_path = posixpath.join(
        posixpath.dirname(target), f"_staging-{uuid.uuid4().hex}"
    )
    fs, source = _resolve_hadoop_path(spark, staging_path)
    destination = _resolve_hadoop_path(spark, target)[1]
    if fs.isDirectory(destination):
        raise IsADirectoryError(target)
    try:
        with closing(fs.create(source, False)) as stream:
            yield FileWriter(spark, stream)
        # On HDFS, renaming over an existing file requires the FileContext API.
        if not fs.rename(source, destination):
            hadoop = spark._jvm.org.apache.hadoop.fs
            options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(source, destination, options)
    finally:
        fs.delete(source, False)
