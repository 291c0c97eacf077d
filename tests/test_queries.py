"""Tests for registered queries against reference SQL on full-size, edge-case and empty tables."""

import re
from importlib import import_module

import pytest

from reelwise.plans.registry import QUERIES
from tests.support import assert_matches_sql, physical_plan, collect_tuples

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Expected output on empty input for queries with no SQL equivalent. Defaults to no rows.
EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "rating_statistics": [(None, None, None, None, 0)],
    "approx_numeric_quartiles": [
        (name, 0, None, None, None)
        for name in ("user_id", "movie_id", "rating", "rated_at", "release_year")
    ],
    "retrain_and_promote": [(0, 0, 0, None, None, None, None, False)],
    "holdout_rmse": [(0, 0, 0, None, None)],
    "tune_factor_model": [
        (rank, reg_param, 0, 0, None, None, False)
        for rank in (5, 10)
        for reg_param in (0.01, 0.1)
    ],
}


def assert_scalable_plan(df):
    plan = physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, tables, name):
    result = QUERIES[name](spark, tables)
    assert_matches_sql(result, SQL_STATEMENTS[name], tables)
    assert_scalable_plan(result)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql_on_edge_cases_without_broadcast(
    spark, awkward_tables, no_broadcast, computed, name
):
    result = QUERIES[name](spark, awkward_tables)
    assert_matches_sql(result, SQL_STATEMENTS[name], awkward_tables)
    for df in computed:
        assert_scalable_plan(df)


@pytest.mark.parametrize("name", [name for name in QUERIES if name != "dashboard_job"])
def test_query_handles_empty_tables(spark, empty_tables, name):
    result = QUERIES[name](spark, empty_tables)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result, SQL_STATEMENTS[name], empty_tables)
    else:
        assert collect_tuples(result) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])


@pytest.mark.parametrize(
    ("name", "scans", "pushed"),
    [
        ("top_genres", {"genres"}, ""),
        (
            "top_rated_action",
            {"movie_id,rating", "movie_id,title,genres"},
            "StringContains(genres",
        ),
        (
            "approx_numeric_quartiles",
            {"user_id,movie_id,rating,rated_at", "movie_id,title"},
            "",
        ),
        ("missing_poster_keys", {"title", "search_key"}, ""),
        (
            "model_coverage",
            {"user_id,movie_id,rating", "user_id", "movie_id"},
            "LessThan(rating",
        ),
    ],
)
def test_scans_prune_columns_and_push_filters(
    spark, small_tables, configure, name, scans, pushed
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(QUERIES[name](spark, small_tables))
    assert (
        set(re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan)))
        == scans
    )
    assert pushed in plan


@pytest.mark.parametrize(
    "name", ["numeric_summary", "box_statistics", "numeric_histograms"]
)
def test_profiles_avoid_shuffling_ratings_with_large_catalog(
    spark, tables, configure, computed, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    QUERIES[name](spark, tables)
    ratings_scan_plans = [
        plan for plan in map(physical_plan, computed) if "rated_at" in plan
    ]
    assert ratings_scan_plans
    assert not any("SortMergeJoin" in plan for plan in ratings_scan_plans)


def test_merged_view_pushes_filters_down_to_ratings_scan(
    spark, tables, configure, no_broadcast
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "views")
    QUERIES["merged_ratings"](spark, tables)
    sc.setLocalProperty("spark.jobGroup.id", None)
    plan = physical_plan(
        spark.sql("SELECT title, rating FROM merged WHERE rated_at > 1700000000")
    )
    assert "GreaterThan(rated_at,1700000000)" in plan and "user_id" not in plan
    assert sc.statusTracker().getJobIdsForGroup("views") == []
