"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# One stack of previous config values per session, so the last thread to exit restores the original.
_EARLIER_CLEANUP: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_CLEANUP_LOCK = Lock()


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a compressed scratch table and clean up the upstream shuffle files.

    Those files are as large as the corpus and would otherwise remain until garbage collection.
    """
    conf = rows.sparkSession.conf
    with _CLEANUP_LOCK:
        previous_values = _EARLIER_CLEANUP.setdefault(rows.sparkSession, [])
        previous_values.append(conf.get(_SHUFFLE_CLEANUP))
        conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, label, compression="zstd")
    finally:
        with _CLEANUP_LOCK:
            conf.set(_SHUFFLE_CLEANUP, previous_values.pop())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def alias_passthrough_columns(
    rows: DataFrame, *drop_cols: str
) -> tuple[DataFrame, dict[str, str]]:
    """Drop ``drop_cols`` and alias the remaining columns to avoid collisions with temporary ones.

    Returns the aliased DataFrame and a mapping from each alias to its original name.
    """
    passthrough_df = rows.drop(*drop_cols)
    names = {f"column_{i}": name for i, name in enumerate(passthrough_df.columns)}
    return passthrough_df.toDF(*names), names


def restore_passthrough_columns(names: dict[str, str]) -> list[Column]:
    """Return the columns aliased by :func:`alias_passthrough_columns` with their original names."""
    return [F.col(alias).alias(original) for alias, original in names.items()]


def cast_id_to_long(name: str) -> Column:
    """Cast an id column to long to match the type that tasks return."""
    return F.col(name).cast("long").alias(name)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def remove_spans(array_col: Column, spans: Column) -> Column:
    """Remove the elements in ``spans``, whose ``first`` and ``last`` are 1-based and inclusive."""
    covered = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )

    def select_uncovered(bound: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(1), F.size(bound)), covered)
        return F.transform(positions, lambda position: F.element_at(bound, position))

    return F.when(F.size(spans) > 0, bind(array_col, select_uncovered)).otherwise(
        array_col
    )
