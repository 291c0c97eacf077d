"""DataFrame utilities and size estimation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TASK_GROUPS = 512


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.col(quote_identifier(name))


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, [column(name).isNotNull() for name in names])


def array_or_empty(name: str) -> Column:
    """Replace null arrays with ``[]``. Consecutive null arrays are very slow to send to Python."""
    return F.coalesce(column(name), F.array())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate in bytes. For tables, it is based on compressed file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def group_by_task(rows: DataFrame) -> GroupedData:
    """Group rows by Spark partition ID into at most ``TASK_GROUPS`` groups.

    A global aggregate merges all partial results in a single task. That does not scale to
    multi-kilobyte sketches from a million tasks, so they are first merged within these groups.
    """
    return rows.withColumn("_tasks", F.spark_partition_id() % TASK_GROUPS).groupBy(
        "_tasks"
    )


def collect_if_within_limit(rows: DataFrame, limit: int) -> pa.Table | None:
    """Collect rows to an Arrow table for broadcasting, or return None if they exceed ``limit``."""
    table = rows.limit(limit + 1).toArrow()
    return table if len(table) <= limit else None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
