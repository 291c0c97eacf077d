"""Tests for scoring user-movie pairs with a model that is too large to broadcast."""

import math
import re

import pytest
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.operators import joins
from reelwise.operators.factors import FactorModel, score_pairs
from tests.support import assert_same_rows, physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("no_broadcast")

PAIRS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
EDGE_CASE_FACTORS = [
    (7, [2.0, 2.0]),
    (None, [1.0, 1.0]),
    (-(2**63), [0.5, 1.0]),
    (2**63 - 1, None),
]
USER_FACTOR_ROWS = [
    (user, [float(user), 1.0]) for user in range(150)
] + EDGE_CASE_FACTORS
MOVIE_FACTOR_ROWS = [
    (movie, [0.5, float(movie)]) for movie in range(100)
] + EDGE_CASE_FACTORS


@pytest.fixture
def model(frame):
    return FactorModel(
        frame(USER_FACTOR_ROWS, schemas.USER_FACTORS),
        frame(MOVIE_FACTOR_ROWS, schemas.MOVIE_FACTORS),
    )


def generate_pairs(spark, user_expr="id % 163", movie_expr="id % 109", count=6000):
    columns = (
        f"{user_expr} AS user_id",
        f"{movie_expr} AS movie_id",
        "double(id % 5) AS rating",
    )
    return spark.range(count, numPartitions=32).selectExpr(*columns)


def compute_expected_scores(pairs, keep_unscored=False, users=USER_FACTOR_ROWS):
    def lookup_vectors(factor_rows, join_key):
        matches = [
            vector for key, vector in factor_rows if key is not None and key == join_key
        ]
        return matches or [None] * keep_unscored

    return [
        (*row, user and movie and user[0] * movie[0] + user[1] * movie[1])
        for row in collect_tuples(pairs)
        for user in lookup_vectors(users, row[0])
        for movie in lookup_vectors(MOVIE_FACTOR_ROWS, row[1])
    ]


@pytest.mark.parametrize("keep_unscored", [False, True])
def test_edge_case_and_skewed_pairs_are_scored_with_one_shuffle(
    spark, frame, model, keep_unscored
):
    edge_cases = [
        (None, 1, 1.0),
        (1, None, 1.0),
        (None, None, None),
        (1, 1, math.nan),
        (1, 1, None),
    ]
    edge_cases += [(-(2**63), -(2**63), 1.0), (2**63 - 1, 1, 1.0), (1, 2**63 - 1, 1.0)]
    pairs = generate_pairs(
        spark, "if(id % 3 = 0, 7, id % 163)", "if(id % 4 = 0, 7, id % 109)"
    )
    pairs = pairs.union(frame(edge_cases * 2, PAIRS_SCHEMA))
    scored = score_pairs(pairs, model, keep_unscored)
    assert scored.columns == [*pairs.columns, "prediction"]
    assert_same_rows(
        scored.collect(), compute_expected_scores(pairs, keep_unscored), tolerance=0
    )
    plan = physical_plan(scored).partition("== Initial Plan ==")[0]
    # Expect one shuffle each for the pairs, the user factors and the movie factors.
    assert len(re.findall(r"\bExchange", plan)) == 3 and "Sort" not in plan


@pytest.mark.parametrize(
    ("user", "movie"),
    [("8", "id % 109"), ("id % 163", "8"), ("8", "8"), ("null", "null")],
)
def test_hot_key_pairs_are_distributed_across_partitions(
    spark, model, configure, user, movie
):
    configure("spark.sql.shuffle.partitions", 16)
    id_exprs = f"if(id % 2 = 0, {user}, id % 163)", f"if(id % 2 = 0, {movie}, id % 109)"
    scored = score_pairs(generate_pairs(spark, *id_exprs), model, keep_unscored=True)
    sizes = [
        size
        for _, size in collect_tuples(scored.groupBy(F.spark_partition_id()).count())
    ]
    assert max(sizes) / sum(sizes) < 0.2


@pytest.mark.parametrize("case", ["few pairs", "narrower ids", "huge model"])
def test_falls_back_from_factor_replication_to_sort_merge_join(
    spark, model, monkeypatch, case
):
    user_expr = "int(id % 163)" if case == "narrower ids" else "id % 163"
    pairs = generate_pairs(spark, user_expr, count=300 if case == "few pairs" else 6000)
    if case == "huge model":
        monkeypatch.setattr(joins, "_HASHED_BYTES_PER_PARTITION", 10)
    scored = score_pairs(pairs, model)
    assert physical_plan(scored).count("SortMergeJoin") == 2
    assert_same_rows(scored, compute_expected_scores(pairs), tolerance=0)


def test_empty_user_factors_produce_no_predictions(spark, frame, model):
    pairs = generate_pairs(spark)
    empty_model = FactorModel(frame([], schemas.USER_FACTORS), model.movies)
    assert collect_tuples(score_pairs(pairs, empty_model)) == []
    assert_same_rows(
        score_pairs(pairs, empty_model, True),
        compute_expected_scores(pairs, True, users=[]),
    )
