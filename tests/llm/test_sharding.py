"""Tests for randomly shuffling rows into shards of exact sizes."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelwise.llm import queries, sharding
from reelwise.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import assert_same_rows, physical_plan, collect_tuples


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    sizes = [
        len(assignments) // num_shards + (shard < len(assignments) % num_shards)
        for shard in range(num_shards)
    ]
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sample_counts = Counter(sample_hypergeometric(rng, 7, 5, 8) for _ in range(10_000))
    for successes in range(9):
        expected = (
            math.comb(7, successes) * math.comb(5, 8 - successes) / math.comb(12, 8)
        )
        assert sample_counts[successes] / 10_000 == pytest.approx(expected, abs=0.015)


def test_samples_from_a_trillion_rows_have_expected_mean_and_std():
    rng = np.random.default_rng(0)
    samples = [
        sample_hypergeometric(rng, 10**11, 9 * 10**11, 10**6) for _ in range(1000)
    ]
    assert np.mean(samples) == pytest.approx(10**5, abs=40)
    assert np.std(samples) == pytest.approx(300, rel=0.1)


def test_communication_matrix_has_exact_row_and_column_sums():
    matrix = np.array(sample_communication_matrix([1000, 0, 1, 333], 4, seed=1))
    assert matrix.sum(axis=1).tolist() == [1000, 0, 1, 333]
    assert matrix.sum(axis=0).tolist() == [334, 334, 333, 333]


def test_shuffle_randomizes_sorted_input_deterministically_per_seed(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_MATRIX_CELLS", 21)
    df = spark.range(6001, numPartitions=5)
    baseline, same_seed, different_seed = (
        sorted(collect_tuples(shuffle_into_shards(df, 7, seed))) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
    assert_shards_balanced_and_contiguous([row[1:] for row in baseline], 7)
    assert np.abs(np.corrcoef(np.array(baseline).T) - np.eye(3)).max() < 0.05
    adjacent_same_shard_rate = np.mean(
        np.diff([shard for _, shard, _ in baseline]) == 0
    )
    assert adjacent_same_shard_rate == pytest.approx(1 / 7, abs=0.02)


def test_skewed_partitions_produce_a_thousand_balanced_shards(spark):
    df = spark.range(20_000, numPartitions=1).union(
        spark.range(20_000, 20_011, numPartitions=6)
    )
    actual = collect_tuples(shuffle_into_shards(df, 1000))
    assert sorted(row[0] for row in actual) == list(range(20_011))
    assert_shards_balanced_and_contiguous([row[1:] for row in actual], 1000)


def test_handles_edge_cases_and_column_name_collisions(frame):
    rows = [
        (None, None, None, 5),
        (1, "", 2, 5),
        (2, "é" * 10**6, 3, 5),
        *[(3, "same", 4, 5)] * 20,
    ]
    result = shuffle_into_shards(
        frame(rows, f"{DOCS_SCHEMA}, position int, shard int"), 30
    )
    assert result.columns == ["doc_id", "text", "position", "shard", "slot"]
    actual = collect_tuples(result)
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in rows])
    assert_shards_balanced_and_contiguous([row[3:] for row in actual], 30)
    assert collect_tuples(shuffle_into_shards(frame([], DOCS_SCHEMA), 3)) == []


def test_written_files_are_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        shuffle_into_shards(spark.range(100), 3), str(tmp_path / "shards")
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 100
    assert all(slots == sorted(slots) for slots in slots_per_file)


def test_query_computes_checksum_for_every_text(spark, small_tables):
    result = queries.document_shards(spark, small_tables)
    docs = collect_tuples(
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in docs
    ]
    actual = collect_tuples(result)
    assert_same_rows([row[:4] for row in actual], expected)
    assert_shards_balanced_and_contiguous([row[4:6] for row in actual], 40)
    assert "Python" not in physical_plan(result)
