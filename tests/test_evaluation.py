"""Tests for backtesting recommendations against later ratings."""

import math

import pytest

from reelwise import schemas
from reelwise.operators import evaluation
from reelwise.operators.factors import FactorModel
from reelwise.operators.recommend import Recommender
from reelwise.plans.recommendations import backtest_recommendations
from reelwise.scratch import materialize
from tests.support import assert_same_rows, physical_plan, collect_tuples


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_history_is_materialized_only_for_users_with_relevant_movies(
    frame, configure, monkeypatch, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    materialized_dfs = []

    def spy_materialize(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(evaluation, "materialize", spy_materialize)
    model = FactorModel(
        frame([(user, [1.0]) for user in (1, 2, 3, 100)], schemas.USER_FACTORS),
        frame(
            [(movie, [float(movie)]) for movie in (10, 20, 30, 40)],
            schemas.MOVIE_FACTORS,
        ),
    )
    # Movie 30 has the most rows but the fewest distinct raters, and movie 40 has no valid rating.
    past = [(user, 20, 3.0, 0) for user in range(100, 200)] + [(100, 30, 3.0, 0)] * 300
    past += [(1, 10, 3.0, 0), (1, 10, 4.0, 1), (3, 10, 3.0, 0), (1, None, 3.0, 0)]
    past += [
        (None, 40, 3.0, 0),
        (100, 40, math.nan, 0),
        (100, 40, None, 0),
        (100, 40, 3.0, None),
    ]
    # User 2 has no rating history, user 3 likes no unseen movie, and user 4 has no factor vector.
    future = [
        (1, 10),
        (1, 20),
        (1, 20),
        (1, 30),
        (2, 20),
        (2, 40),
        (3, 10),
        (4, 20),
        (None, 20),
    ]
    future = [(*pair, 5.0, 2) for pair in future]
    past, future = (frame(rows, schemas.RATINGS) for rows in (past, future))

    result = evaluation.backtest(model, past, future, k=1)
    expected = [
        ("model", 2, 1, 1, 0.5, 0.25, 0.5),
        ("popular", 2, 1, 2, 1.0, 0.75, 1.0),
    ]
    assert_same_rows(result, expected)
    assert max(df.count() for df in materialized_dfs) < 10


def test_backtest_scans_each_table_once(
    spark, small_tables, configure, no_broadcast, computed
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    collect_tuples(backtest_recommendations(spark, small_tables))
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in computed)
    for table in ("ratings", "rating_log", "user_factors", "movie_factors"):
        assert plans.count(f"/{table}.parquet") == 1, table


def test_recommenders_with_same_movies_scan_seen_pairs_once(frame, no_broadcast):
    users_df = frame([(1, [1.0])], schemas.USER_FACTORS)
    movies = [(10, [1.0]), (20, [2.0])]
    seen_df = materialize(frame([(1, 10)], "user_id bigint, movie_id bigint"), "seen")
    first_df, second_df = (
        Recommender(FactorModel(users_df, frame(rows, schemas.MOVIE_FACTORS))).lists(
            seen_df
        )
        for rows in (movies, movies[::-1])
    )
    union_df = first_df.union(second_df)
    assert union_df.collect() == [(1, [(20, 2.0)])] * 2
    assert (
        physical_plan(union_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
