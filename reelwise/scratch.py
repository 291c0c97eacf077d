"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelwise import files

# Only folders tracked in these two registries are deleted, and only this module adds to them.
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE_FOLDERS: ContextVar[list[str]] = ContextVar("scratch folders")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwise-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else as long as the application.
    """
    folder = files.make_temporary_folder(
        spark, get_scratch_root(spark), f"reelwise-{label}"
    )
    _SCOPE_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this thread creates within the block and delete them on exit."""
    folders: list[str] = []
    token = _SCOPE_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPE_FOLDERS.reset(token)
        for folder in folders:
            files.remove_temporary_folder(spark, folder)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet options and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics, so it broadcasts the table only if it is small. Columns in
    ``partition_by`` come last in the result, and filters on them use partition pruning.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    path = posixpath.join(folder, "rows")
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    table = spark.read.schema(rows.schema).parquet(path)
    _TABLE_FOLDERS[table] = folder
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables from :func:`materialize` after their last use. Other DataFrames are ignored."""
    for table in tables:
        if folder := _TABLE_FOLDERS.pop(table, None):
            files.remove_temporary_folder(table.sparkSession, folder)
