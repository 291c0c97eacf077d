"""Skew-aware joins between a large DataFrame and a lookup table.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
A lookup that was just aggregated on the join key does not, so this module salts hot keys instead.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.frames import (
    group_by_task,
    column,
    estimated_bytes,
    fits_broadcast,
    all_not_null,
    create_local_df,
)

# The sketch tracks many more keys than it reports, within the range that Spark allows.
_TRACKED_PER_REPORTED = 25
_TRACKED_KEYS = range(50_000, 1_000_001)
# A hash table cannot spill, and uses many times more memory than the compressed rows.
_HASHED_BYTES_PER_PARTITION = 16 * 2**20
# Lookup rows replicated across partitions compress worse than repeated values in joined rows.
_ROWS_PER_COPY = 2


class KeySkew:
    """Statistics on the most frequent keys, computed lazily with a single-pass sketch."""

    def __init__(self, rows: DataFrame, key: str):
        self._keys = rows.select(F.col(key).alias("key"))

    @cached_property
    def _counts(self) -> tuple[int, dict]:
        """The number of rows with a non-null key, and approximate counts of the top keys."""
        # At most this many keys can each fill more than half a partition.
        max_hot_keys = 2 * int(
            self._keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tracked = min(
            max(_TRACKED_PER_REPORTED * max_hot_keys, _TRACKED_KEYS[0]),
            _TRACKED_KEYS[-1],
        )
        num_reported = min(
            max(max_hot_keys, num_tracked // _TRACKED_PER_REPORTED), num_tracked
        )
        top_keys = F.expr(f"approx_top_k(key, {num_reported}, {num_tracked})")
        # Encode the total as the count of the null key, so the same query returns it.
        total = F.array(
            F.struct(F.lit(None).alias("item"), F.count("*").alias("count"))
        )
        counts = dict(
            group_by_task(self._keys.filter(all_not_null("key")))
            .agg(F.inline(F.concat(top_keys, total)))
            .groupBy("item")
            .agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"), "item")
            .take(num_reported + 1)
        )
        return counts.pop(None, 0), counts

    @property
    def total(self) -> int:
        """The number of rows with a non-null key."""
        return self._counts[0]

    @property
    def largest_count(self) -> int:
        """The approximate row count of the most frequent key, or 0 if the sketch reports none."""
        return max(self._counts[1].values(), default=0)

    def pieces(self, partitions: int) -> dict:
        """Return the number of salt buckets per hot key, so that none exceeds half a partition."""
        total, counts = self._counts
        bucket_size = max(total / partitions / 2, 1)
        return {
            key: math.ceil(count / bucket_size)
            for key, count in counts.items()
            if count > bucket_size
        }


class JoinGrid:
    """Grid partitioning for joining rows to two large lookups with a single shuffle.

    Each of the two join keys is hashed into blocks, and each pair of blocks is one partition,
    identified by ``_cell``. An input row is assigned to one cell, while a lookup row is replicated
    to all cells of its block. The salt buckets of a hot key map to adjacent blocks.
    """

    def __init__(self, blocks: dict[str, int], hot_keys: dict[str, DataFrame]):
        self._blocks, self._hot_keys = blocks, hot_keys
        self._cells = math.prod(blocks.values())

    @classmethod
    def if_cheaper(
        cls, rows: DataFrame, lookups: dict[str, DataFrame], skews: dict[str, KeySkew]
    ) -> JoinGrid | None:
        """Build a grid of about one cell per shuffle partition that minimises lookup replication.

        Return None if any side can be broadcast, the join key types differ, replication would cost
        about as much as shuffling the rows again, or a task could not hold its two blocks as hash
        tables.
        """
        if any(fits_broadcast(side) for side in (rows, *lookups.values())):
            return None
        # Equal keys of different types hash to different blocks.
        if any(
            rows.schema[key].dataType != lookups[key].schema[key].dataType
            for key in lookups
        ):
            return None
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = {key: max(lookup.count(), 1) for key, lookup in lookups.items()}
        smaller, larger = sorted(counts, key=counts.get)
        blocks = {
            smaller: max(
                round(math.sqrt(partitions * counts[smaller] / counts[larger])), 1
            )
        }
        blocks[larger] = math.ceil(partitions / blocks[smaller])
        num_replicas = (
            counts[smaller] * blocks[larger] + counts[larger] * blocks[smaller]
        )
        bytes_per_task = sum(
            estimated_bytes(lookup) // blocks[key] for key, lookup in lookups.items()
        )
        if (
            bytes_per_task > _HASHED_BYTES_PER_PARTITION
            or num_replicas * _ROWS_PER_COPY > skews[larger].total
        ):
            return None
        hot_keys = {
            key: _hot_keys(rows, key, skews[key].pieces(partitions)) for key in lookups
        }
        return cls(blocks, hot_keys)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``_cell`` and repartition by it."""
        with_blocks = rows
        for key, hot_keys in self._hot_keys.items():
            with_blocks = self._with_block(
                _add_salt(with_blocks, key, hot_keys, self._cells), key
            )
        return self._into_cells(with_blocks, rows.columns)

    def copies(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each lookup row to every ``_cell`` that may contain rows with its key."""
        (other_key,) = self._blocks.keys() - {key}
        salted = _replicate_lookup_by_salt(lookup, key, self._hot_keys[key]).filter(
            F.col("_salt") < self._blocks[key]
        )
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.lit(self._blocks[other_key] - 1))
        )
        with_blocks = self._with_block(salted, key).withColumn(
            f"_{other_key}_block", other_blocks
        )
        return self._into_cells(with_blocks, lookup.columns)

    def _with_block(self, salted: DataFrame, key: str) -> DataFrame:
        block = F.pmod(F.hash(key).cast("bigint") + F.col("_salt"), self._blocks[key])
        return salted.withColumn(f"_{key}_block", block.cast("int"))

    def _into_cells(self, with_blocks: DataFrame, names: list[str]) -> DataFrame:
        first_key, second_key = self._blocks
        cell = F.col(f"_{first_key}_block") * self._blocks[second_key] + F.col(
            f"_{second_key}_block"
        )
        with_cell = with_blocks.select(*map(column, names), cell.alias("_cell"))
        # Unlike hash partitioning, this is preserved by a join on the cell plus another key.
        return with_cell.repartitionById(self._cells, "_cell")


def should_use_shuffle_hash_join(lookup: DataFrame) -> bool:
    """Return whether ``lookup`` is too large to broadcast but each partition fits in memory."""
    partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_bytes = partitions * _HASHED_BYTES_PER_PARTITION
    return not fits_broadcast(lookup) and estimated_bytes(lookup) <= max_bytes


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    skew: KeySkew | None = None,
    hashed: bool = False,
    grid: JoinGrid | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    If either side can be broadcast, the other is not shuffled. Otherwise this falls back to
    :func:`salted_join`.
    """
    if not fits_broadcast(lookup):
        if not fits_broadcast(rows):
            return salted_join(rows, lookup, key, how, skew, hashed, grid)
        # Spark can broadcast the left side only in an inner join, but it can always broadcast
        # the left keys to prefilter the right side.
        if how != "inner":
            lookup = lookup.join(rows.select(key), key, "left_semi")
    return _select_left_columns_first(rows, rows.join(lookup, key, how))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    skew: KeySkew | None = None,
    hashed: bool = False,
    grid: JoinGrid | None = None,
) -> DataFrame:
    """Join with hot keys salted across several tasks and their lookup rows replicated to each.

    Pass ``skew`` to reuse key statistics, or to compute them from rows that are cheaper to scan.
    Set ``hashed`` to use a shuffle hash join, which streams the rows instead of buffering and
    sorting them. Rows partitioned by a ``grid`` are already salted and are not shuffled again.
    """

    def join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return left.join(
            right.hint("shuffle_hash") if hashed else right, list(keys), how
        )

    if grid:
        return _select_left_columns_first(
            rows, join(rows, grid.copies(lookup, key), key, "_cell")
        )
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = (skew or KeySkew(rows, key)).pieces(partitions)
    # These join types drop null keys before the shuffle, so only hot keys would need salting.
    if not salt_counts and how in ("inner", "left_semi"):
        return _select_left_columns_first(rows, join(rows, lookup, key))
    hot_keys = _hot_keys(rows, key, salt_counts)
    salted = _add_salt(rows, key, hot_keys, partitions)
    replicated = _replicate_lookup_by_salt(lookup, key, hot_keys)
    return _select_left_columns_first(
        rows, join(salted, replicated, key, "_salt").drop("_salt")
    )


def _hot_keys(rows: DataFrame, key: str, salt_counts: dict) -> DataFrame:
    key_type = rows.schema[key].dataType.simpleString()
    return create_local_df(
        rows.sparkSession, salt_counts.items(), f"{key} {key_type}, _pieces int"
    )


def _add_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, partitions: int
) -> DataFrame:
    """Add a ``_salt`` column that assigns each row to one of its key's salt buckets."""
    # Null keys never match, so they can be salted without replicating the lookup side.
    num_salts = F.when(F.col(key).isNull(), 2 * partitions).otherwise(
        F.nvl("_pieces", F.lit(1))
    )
    # Derive the salt from another id column and the source partition, which separates duplicate
    # rows. Neither depends on row order, so the salt is deterministic across task retries.
    other_ids = [
        column(name) for name, dtype in rows.dtypes if dtype == "bigint" and name != key
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *other_ids[:1]), num_salts)
    salted = rows.join(F.broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    return salted.drop("_pieces")


def _replicate_lookup_by_salt(
    lookup: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Replicate each lookup row once per ``_salt`` value of its key."""
    return (
        lookup.filter(all_not_null(key))
        .join(F.broadcast(hot_keys), key, "left")
        .withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.nvl("_pieces", F.lit(1)) - 1))
        )
        .drop("_pieces")
    )


def _select_left_columns_first(rows: DataFrame, joined: DataFrame) -> DataFrame:
    right_columns = [name for name in joined.columns if name not in rows.columns]
    return joined.select([column(name) for name in rows.columns + right_columns])
