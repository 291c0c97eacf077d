"""Tests for ALS fold-in and refitting against a per-vector NumPy reference implementation."""

from itertools import islice
from pathlib import Path

import numpy as np
import pytest

from reelwise.jobs.training import materialize_cleaned_ratings
from reelwise.operators import least_squares
from reelwise.operators.factors import score_pairs
from reelwise.operators.training import AlsSettings, init_movie_factors
from reelwise.plans import models, ratings_sql
from reelwise.sources.tables import read_tables
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(params=["small_tables", "awkward_tables"])
def folder(request):
    if request.param == "awkward_tables":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def load_factor_vectors(folder, table):
    return {
        key: np.array(vector)
        for key, vector in connect_duckdb(folder).table(table).fetchall()
    }


def load_trainable_ratings(folder):
    cleaned = connect_duckdb(folder).sql(ratings_sql.CLEAN_RATINGS).df()
    return cleaned[
        cleaned["movie_id"].isin(load_factor_vectors(folder, "movie_factors"))
    ]


def fit(ratings, id_col, fixed_id_col, fixed_factors):
    """Fit a ridge regression per ID as ordinary least squares with ten added penalty rows."""
    vectors = {}
    for entity_id, rows in ratings.groupby(id_col):
        penalty = np.sqrt(0.01 * len(rows)) * np.eye(10)
        design = [
            *(fixed_factors[fixed_id] for fixed_id in rows[fixed_id_col]),
            *penalty,
        ]
        vectors[entity_id] = np.linalg.lstsq(design, [*rows["rating"], *[0] * 10])[0]
    return vectors


def iter_als_predictions(folder):
    ratings, movies = load_trainable_ratings(folder), load_factor_vectors(
        folder, "movie_factors"
    )
    while True:
        users = fit(ratings, "user_id", "movie_id", movies)
        movies = fit(ratings, "movie_id", "user_id", users)
        yield [
            (u, m, r, users[u] @ movies[m])
            for u, m, r, _ in ratings.itertuples(index=False)
        ]


def test_fold_in_matches_per_user_ridge_regression(spark, folder):
    ratings = load_trainable_ratings(folder)
    ratings = ratings[
        ~ratings["user_id"].isin(load_factor_vectors(folder, "user_factors"))
    ]
    vectors = fit(
        ratings, "user_id", "movie_id", load_factor_vectors(folder, "movie_factors")
    )
    counts = ratings["user_id"].value_counts()
    assert vectors
    assert_same_rows(
        models.fold_in_users(spark, folder),
        [
            (user, i, x, counts[user])
            for user in vectors
            for i, x in enumerate(vectors[user])
        ],
    )


def test_refit_matches_five_reference_als_iterations(spark, folder):
    iterations = iter_als_predictions(folder)
    expected = [next(iterations) for _ in range(5)][-1]
    assert_same_rows(
        models.refit_from_stored_model(spark, folder), expected, tolerance=1e-8
    )


def test_als_matches_reference_when_movies_exceed_broadcast_limit(spark, folder):
    log, movies = read_tables(spark, folder, "rating_log", "movie_factors")
    cleaned = materialize_cleaned_ratings(log)
    iterations = least_squares.iterate_als(cleaned, movies, broadcast_movies=5)
    actual, expected = next(
        islice(zip(iterations, iter_als_predictions(folder)), 1, None)
    )
    assert_same_rows(score_pairs(cleaned, actual.model()), expected, tolerance=1e-8)


@pytest.fixture
def long_tail(spark, frame):
    """Return ratings with long-tail movie popularity and factors for all but every ninth movie."""
    rng = np.random.default_rng(3)
    users = rng.integers(3000, size=30_000)
    movies = 4000 ** rng.random(30_000)
    pairs = set(zip(users.tolist(), movies.astype(int).tolist())) | {(-1, 9)}
    rows = [(user, movie, rng.integers(1, 11) / 2) for user, movie in pairs]
    ratings = frame(rows, "user_id bigint, movie_id bigint, rating double")
    movie_ids = spark.range(4100).filter("id % 9 > 0").toDF("movie_id")
    return ratings, init_movie_factors(movie_ids, AlsSettings())


def list_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {
        path
        for root in disk.localDirsString()
        for path in Path(root).glob("*/shuffle_*.data")
    }


def test_blocked_als_iteration_shuffles_less_than_one_vector_per_rating(
    spark, long_tail
):
    ratings, initial_factors = long_tail
    iterations = least_squares.iterate_als(ratings, initial_factors, broadcast_movies=5)
    next(iterations)
    existing_files = list_shuffle_files(spark)
    next(iterations)
    shuffle_bytes = sum(
        path.stat().st_size for path in list_shuffle_files(spark) - existing_files
    )
    assert shuffle_bytes < 80 * ratings.count()


@pytest.mark.parametrize("block_size", [20_000, least_squares.BLOCK_SIZE])
def test_blocked_als_matches_broadcast_als_across_block_sizes(long_tail, block_size):
    blocked = least_squares.iterate_als(
        *long_tail, broadcast_movies=5, block_size=block_size
    )
    actual, expected = next(
        islice(zip(blocked, least_squares.iterate_als(*long_tail)), 1, None)
    )
    assert_same_rows(actual.users, expected.users, tolerance=1e-8)
    assert_same_rows(actual.movies, expected.movies, tolerance=1e-8)


def test_refit_stops_early_when_rmse_converges(spark, small_tables):
    expected, previous_rmse = [], np.inf
    for iteration, rows in zip(range(1, 21), iter_als_predictions(small_tables)):
        rmse = np.sqrt(
            np.mean([(rating - prediction) ** 2 for *_, rating, prediction in rows])
        )
        expected.append((iteration, rmse, rmse >= 0.99 * previous_rmse))
        if expected[-1][-1]:
            break
        previous_rmse = rmse
    assert_same_rows(
        models.refit_until_converged(spark, small_tables), expected, tolerance=1e-8
    )
