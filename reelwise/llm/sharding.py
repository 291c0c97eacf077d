"""A uniform random shuffle into shards of exact sizes, with a single exchange of the rows.

The number of rows each partition sends to each shard is sampled up front, from the distribution of
those counts under a uniform permutation (Gustedt, "Efficient sampling of random
permutations", 2008). Each partition then permutes its rows, splits them by these counts and sends
them, and each shard permutes the rows it receives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    get_shuffle_partitions,
    store,
)
from reelwise.operators.frames import create_local_df

# The communication matrix is broadcast, so partitions are coalesced to keep it within this size.
MAX_MATRIX_CELLS = 2**20

# monotonically_increasing_id keeps the row index in these low bits and the partition id above them.
_ROW_BITS = 33
_PIECES_PER_PARTITION = 8


def sample_hypergeometric(
    rng: np.random.Generator, good: int, bad: int, draws: int
) -> int:
    """Sample the number of good items among ``draws`` items drawn without replacement.

    NumPy's sampler is limited to a billion items. This one inverts the CDF over all outcomes whose
    probability is significant in double precision.
    """
    lower = max(draws - bad, 0)
    upper = min(draws, good)
    if lower == upper:
        return lower
    mean = draws * good / (good + bad)
    half_width = 10 * math.sqrt(mean) + 50
    start = max(lower, int(mean - half_width))
    hits = np.arange(start, min(upper, int(mean + half_width)), dtype=float)
    pmf_ratios = (
        (good - hits) * (draws - hits) / ((hits + 1) * (bad - draws + hits + 1))
    )
    log_pmf = np.concatenate([[0], np.log(pmf_ratios).cumsum()])
    cdf = np.exp(log_pmf - log_pmf.max()).cumsum()
    return start + int(np.searchsorted(cdf, rng.random() * cdf[-1]))


def sample_communication_matrix(
    partition_sizes: Sequence[int], shards: int, seed: int
) -> list[list[int]]:
    """Sample how many rows each partition sends to each of the equal-sized shards."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(partition_sizes), shards)
    capacities = [base_size + (shard < remainder) for shard in range(shards)]
    matrix = []
    for unassigned in partition_sizes:
        remaining_capacity, counts = sum(capacities), []
        for capacity in capacities:
            remaining_capacity -= capacity
            counts.append(
                sample_hypergeometric(rng, capacity, remaining_capacity, unassigned)
            )
            unassigned -= counts[-1]
        capacities = [capacity - count for capacity, count in zip(capacities, counts)]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot`` within it, consecutive from 0.

    Shard sizes differ by at most one row, and every such assignment is equally likely. The result
    is deterministic given the seed and input partitions. Values are never inspected, so nulls, long
    texts and duplicates are treated like any other row. Empty input gives empty output. Existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if not 1 <= shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_CELLS}")
    payload, names = alias_passthrough_columns(rows, "shard", "slot")
    # Materialize so that the counts and the exchange see the same partitions, even after retries.
    permuted = store(
        payload.coalesce(MAX_MATRIX_CELLS // shards)
        .withColumn("lot", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions("lot")
        .select(*names, F.monotonically_increasing_id().alias("position")),
        "permuted",
    )
    sharded = _permute_within_shards(
        _assign_shards(permuted, shards, seed), shards, seed
    )
    return sharded.select(*restore_passthrough_columns(names), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned into ``shard=N`` directories, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_shards(permuted: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each partition into a position range per shard, sized by the communication matrix."""
    by_partition = permuted.groupBy(F.shiftright("position", _ROW_BITS))
    sizes = dict(sorted(by_partition.count().collect()))
    ranges = [
        (shard, first, first + count - 1)
        for partition_id, counts in zip(
            sizes, sample_communication_matrix(list(sizes.values()), shards, seed)
        )
        for shard, first in enumerate(
            accumulate(counts[:-1], initial=partition_id << _ROW_BITS)
        )
        if (count := counts[shard])
    ]
    # Bin the range join by mean range length, so a row joins about two ranges, not one per shard.
    bin_size = sum(sizes.values()) // max(len(ranges), 1) + 1
    ranges_df = create_local_df(
        permuted.sparkSession, ranges, "shard int, first long, last long"
    )
    bins = F.expr(f"explode(sequence(first DIV {bin_size}, last DIV {bin_size}))")
    return (
        permuted.withColumn("stretch", F.expr(f"position DIV {bin_size}"))
        .join(F.broadcast(ranges_df.withColumn("stretch", bins)), "stretch")
        .filter("position BETWEEN first AND last")
    )


def _permute_within_shards(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """Order each shard by a new random key, in buckets so that no task holds a whole shard."""
    num_buckets = math.ceil(
        _PIECES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession) / shards
    )
    random_key = F.xxhash64(F.lit(seed), "shard", "position")
    bucketed = rows.withColumns(
        {"lot": random_key, "piece": F.pmod(random_key, num_buckets)}
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    # This has a few rows per shuffle partition or one per shard, regardless of input size.
    first_slots = (
        bucketed.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", (running_count - F.col("count")).alias("first_slot"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy("lot", "position")
    )
    return bucketed.join(F.broadcast(first_slots), ["shard", "piece"]).withColumn(
        "slot", F.col("first_slot") + row_num - 1
    )
