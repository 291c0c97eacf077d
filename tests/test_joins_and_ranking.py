"""Tests for operators that avoid single-task bottlenecks from key skew and global ordering."""

from itertools import islice

import pytest
from pyspark.sql import functions as F

from reelwise.operators import joins, merged
from reelwise.operators.joins import KeySkew, lookup_join
from reelwise.operators.ranking import add_row_index, top_n, top_per_group
from tests.support import assert_same_rows, physical_plan, collect_tuples

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return rows where a third have key 7, a third have a null key and the rest are uniform."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id") % 1000)
    return spark.range(ROW_COUNT, numPartitions=32).select("id", key.alias("key"))


@pytest.fixture
def lookup(frame):
    rows = [(key, f"v{key}") for key in range(500)] + [(7, "again"), (None, "nobody's")]
    return frame(rows, "key bigint, value string")


@pytest.fixture
def fixed_partitions(configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def largest_partition_fraction(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcast, how):
    joined = lookup_join(skewed, lookup, "key", how)
    assert_same_rows(joined, skewed.join(lookup, "key", how).select(joined.columns))


def test_salting_reduces_hot_and_null_key_skew(
    skewed, lookup, no_broadcast, fixed_partitions
):
    assert largest_partition_fraction(skewed.join(lookup, "key", "left")) > 0.45
    assert largest_partition_fraction(lookup_join(skewed, lookup, "key", "left")) < 0.2


def test_uniform_keys_are_not_salted(skewed, lookup, no_broadcast):
    assert "_salt" not in physical_plan(
        lookup_join(skewed.filter("key != 7"), lookup, "key")
    )


def test_small_lookup_is_broadcast_without_salt(skewed, lookup):
    plan = physical_plan(lookup_join(skewed, lookup, "key", "left"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_before_shuffle(
    skewed, lookup, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    joined = lookup_join(lookup, skewed, "key", how)
    assert "BroadcastHashJoin" in physical_plan(
        joined
    ) and "_salt" not in physical_plan(joined)
    assert_same_rows(joined, lookup.join(skewed, "key", how))


def enrich_with_sql_and_dataframe(spark, skewed, lookup):
    ratings = skewed.toDF("user_id", "movie_id")
    movies = lookup.toDF("movie_id", "title")
    merged.register_views(movies, ratings)
    return spark.table("merged").drop("release_year"), merged.enrich_ratings(
        ratings, movies
    )


def test_large_catalog_uses_shuffled_hash_join_without_sort(
    spark, skewed, lookup, no_broadcast
):
    expected = collect_tuples(
        skewed.join(lookup, "key", "left").select("id", "key", "value")
    )
    for df in enrich_with_sql_and_dataframe(spark, skewed, lookup):
        assert "ShuffledHashJoin" in physical_plan(df) and "Sort" not in physical_plan(
            df
        )
        assert_same_rows(df, expected)


def test_catalog_join_uses_broadcast_when_small_and_sort_merge_when_too_large_to_hash(
    spark, skewed, lookup, configure, monkeypatch
):
    for df in enrich_with_sql_and_dataframe(spark, skewed, lookup):
        assert "BroadcastHashJoin" in physical_plan(df)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_PARTITION", 10)
    for df in enrich_with_sql_and_dataframe(spark, skewed, lookup):
        assert "SortMergeJoin" in physical_plan(df)


def test_key_skew_detects_hot_key(skewed):
    skew = KeySkew(skewed, "key")
    assert skew.largest_count == pytest.approx(ROW_COUNT / 3, rel=0.01)
    assert list(skew.pieces(partitions=8)) == [7]


def test_row_index_is_ordered_and_contiguous(skewed, fixed_partitions):
    indexed = add_row_index(
        skewed, [F.col("key").asc_nulls_last()], "index", keep=["key"]
    )
    keys = sorted(
        (key for _, key in collect_tuples(skewed)), key=lambda key: (key is None, key)
    )
    assert sorted(collect_tuples(indexed)) == list(enumerate(keys))


def test_row_index_distributes_duplicates_across_partitions(spark, fixed_partitions):
    duplicates = spark.range(ROW_COUNT, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    assert largest_partition_fraction(add_row_index(duplicates, ["key"], "index")) < 0.3


def collect_with_shuffle_loss(df):
    """Collect all rows, unregistering shuffle outputs halfway through to simulate executor loss."""
    row_iter = df.toLocalIterator()
    first_half = list(islice(row_iter, ROW_COUNT // 2))
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return first_half + list(row_iter)


def test_salting_and_row_index_survive_executor_loss(
    skewed, lookup, no_broadcast, fixed_partitions
):
    joined = lookup_join(skewed, lookup, "key", "left")
    expected = skewed.join(lookup, "key", "left").select(joined.columns)
    assert_same_rows(collect_with_shuffle_loss(joined), expected)
    indexed = collect_with_shuffle_loss(
        add_row_index(skewed, ["id"], "index", keep=["id"])
    )
    assert_same_rows(indexed, [(i, i) for i in range(ROW_COUNT)])


def test_top_n_limits_are_applied_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in physical_plan(
        top_n(skewed, [F.desc("key"), "id"], 3)
    )
    ranked = top_per_group(skewed, "key", [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in physical_plan(ranked)
    assert_same_rows(
        ranked.filter("key = 7"), [(ROW_COUNT - 3, 7, 1), (ROW_COUNT - 6, 7, 2)]
    )
