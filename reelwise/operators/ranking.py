"""Top-N selection and row numbering that never sort an unbounded number of rows in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.frames import column, create_local_df
from reelwise.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_n(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows in order, ranked from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so skewed groups are pruned map-side.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def add_row_index(
    df: DataFrame,
    order_by: SortOrder,
    index_col: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a consecutive 0-based row index, retaining the columns in ``keep`` (default: all).

    To scale to any input size, rows are range-partitioned, sorted and numbered within each
    partition, then offset by the row count of the preceding partitions. The partitions are
    materialized first because their boundaries are sampled and would change on recomputation.
    """
    keep = [column(name) for name in keep or df.columns]
    # Using the source partition id as the last key lets identical rows span multiple partitions.
    partitioned = materialize(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .select(
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id()
            .bitwiseAND(2**_ROW_BITS - 1)
            .alias("_within"),
            *keep,
        ),
        "ranges",
    )
    # Safe to collect: at most one row per shuffle partition, regardless of input size.
    partition_sizes = dict(sorted(partitioned.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_local_df(df.sparkSession, offsets, "_range int, _start bigint")
    return partitioned.join(F.broadcast(offsets_df), "_range").select(
        (F.col("_start") + F.col("_within")).alias(index_col), *keep
    )
