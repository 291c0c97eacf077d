"""Tests for top-k search over unseen movies against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise import schemas
from reelwise.operators import vector_search
from reelwise.operators.factors import FactorModel
from reelwise.operators.movie_shards import MovieShards
from reelwise.operators.recommend import (
    Recommender,
    explode_recommendations,
    similar_movies,
)
from reelwise.operators.vector_search import IndexShard
from reelwise.plans import models, recommendations, recommendations_sql
from reelwise.plans.shared_sql import SEEN_PAIRS
from tests.support import (
    assert_same_rows,
    brute_force_top_k,
    connect_duckdb,
    collect_tuples,
)


def generate_factor_vectors(count, seed, rank=6):
    """Generate random vectors clustered around a common direction to mimic trained factors."""
    return (
        np.random.default_rng(seed).normal(0.7, 0.5, (count, rank)).astype(np.float32)
    )


@pytest.fixture(scope="module")
def world():
    """Return user factors, movie factors and seen pairs.

    Covers tied scores, 64-bit IDs and users who have seen all or nearly all movies.
    """
    rng = np.random.default_rng(5)
    movies = dict(
        zip(
            (rng.permutation(700) * 2**33 - 5).tolist(), generate_factor_vectors(700, 1)
        )
    )
    movie_ids = list(movies)
    movies |= dict.fromkeys(movie_ids[::3], np.full(6, 1.1, np.float32))
    users = dict(enumerate(generate_factor_vectors(60, 2)))
    users |= {2**62: np.zeros(6, np.float32), -1: -users[0]}
    seen = {
        (user, int(movie))
        for user in range(3, 50)
        for movie in rng.choice(movie_ids, 200)
    }
    seen |= {(0, movie) for movie in movie_ids} | {
        (1, movie) for movie in movie_ids[4:]
    }
    seen |= {(2, 12345), (999, 0)}
    return users, movies, seen


def build_factor_model(frame, users, movies):
    return FactorModel(
        frame([(key, v.tolist()) for key, v in users.items()], schemas.USER_FACTORS),
        frame([(key, v.tolist()) for key, v in movies.items()], schemas.MOVIE_FACTORS),
    )


def recommend(frame, users, movies, seen, k=10, recall=1.0, **layout):
    model = build_factor_model(frame, users, movies)
    pairs = frame(list(seen) * 2, "user_id bigint, movie_id bigint")
    user_ids = frame([(user,) for user in [*users, 999]], "user_id bigint")
    return explode_recommendations(
        Recommender(model, **layout).lists(pairs, k, recall, user_ids)
    )


@pytest.mark.parametrize("k", [1, 10, 300])
def test_single_shard_matches_brute_force(frame, world, k):
    assert_same_rows(
        recommend(frame, *world, k), brute_force_top_k(*world, k), tolerance=0
    )


@pytest.mark.parametrize("shard_movies", [7, 300])
def test_multiple_shards_match_brute_force(frame, world, no_broadcast, shard_movies):
    actual = recommend(frame, *world, shard_movies=shard_movies, tile_users=25)
    assert_same_rows(actual, brute_force_top_k(*world, 10), tolerance=0)


@pytest.mark.parametrize("centre", [0.0, 0.7])
def test_shard_pruning_preserves_exact_top_k(frame, centre):
    users, movies = (
        dict(enumerate(generate_factor_vectors(n, seed=n) - centre))
        for n in (200, 3000)
    )
    actual = recommend(frame, users, movies, set(), k=3, shard_movies=100)
    assert_same_rows(actual, brute_force_top_k(users, movies, set(), 3), tolerance=0)


def test_most_user_shard_pairs_are_pruned(frame):
    users, movies = (
        dict(enumerate(generate_factor_vectors(n, seed=n))) for n in (200, 5000)
    )
    model = build_factor_model(frame, users, movies)
    shards = MovieShards(model.users, model.movies, shard_movies=500, tile_users=100)
    initial_top_k = Recommender(FactorModel(model.users, shards.first())).lists(
        frame([], "user_id bigint, movie_id bigint"),
        users=model.users.select("user_id"),
    )
    assert shards.visits(initial_top_k, k=10).count() < 0.2 * 9 * len(users)


def test_rejects_invalid_k_and_recall(frame, world):
    for invalid_kwargs in ({"k": 0}, {"recall": 0.0}, {"recall": 1.5}):
        with pytest.raises(ValueError):
            recommend(frame, *world, **invalid_kwargs)


def search(users, movies, recall):
    batch = pa.record_batch(
        {
            "features": list(users),
            "seen": pa.nulls(len(users), pa.list_(pa.int64())),
            "floor": np.full(len(users), -np.inf),
        }
    )
    candidates = pa.table(
        {"movie_id": np.arange(len(movies)), "features": list(movies)}
    )
    entries = IndexShard(candidates, batch[:256], recall).recommend(batch, 10)
    return entries.flatten().field("score").to_numpy().reshape(-1, 10)


@pytest.mark.parametrize("centre", [0.0, 0.7])
def test_cell_pruning_is_exact_unless_target_recall_is_lowered(centre):
    users = generate_factor_vectors(1500, 1, rank=10) - centre
    movies = generate_factor_vectors(20_000, 2, rank=10) - centre
    top_scores = -np.sort(-(users.astype(float) @ movies.astype(float).T), axis=1)[
        :, :10
    ]
    np.testing.assert_allclose(search(users, movies, 1.0), top_scores, rtol=1e-12)
    assert 0.93 < (search(users, movies, 0.96) >= top_scores[:, -1:] - 1e-9).mean() < 1


@pytest.mark.parametrize("seed", range(20))
def test_search_handles_ties_score_thresholds_and_seen_movies_in_small_cells(
    monkeypatch, seed
):
    monkeypatch.setattr(vector_search, "CELL_SIZE", 3)
    rng = np.random.default_rng(seed)
    rank, k, count = rng.integers(1, [4, 8, 60])
    users, movies = (rng.integers(-1, 2, (n, rank)) / 3 for n in (25, count))
    seen = [rng.permutation(count)[: rng.integers(count + 1)] for _ in users]
    min_scores = rng.choice([-np.inf, 0.0, 1 / 9], len(users))
    batch = pa.record_batch(
        {"features": list(users), "seen": seen, "floor": min_scores}
    )
    shard = IndexShard(
        pa.table({"movie_id": np.arange(count), "features": list(movies)}), batch
    )
    for user, entries in enumerate(shard.recommend(batch, k).to_pylist()):
        pairs = {(user, movie) for movie in seen[user]}
        top_k = brute_force_top_k(
            {user: users[user]}, dict(enumerate(movies)), pairs, k
        )
        assert entries == [
            {"movie_id": m, "score": s} for *_, m, s in top_k if s >= min_scores[user]
        ]


def test_search_prunes_candidates_when_many_scores_tie(monkeypatch):
    users = generate_factor_vectors(300, 1)
    movies = generate_factor_vectors(30_000, 2)
    users[::3], movies[::3] = 0, 3
    candidate_counts = []
    original_offer = vector_search._TopKBuffer.offer

    def count_candidates(buffer, *args):
        candidate_counts.append(len(args[0]))
        original_offer(buffer, *args)

    monkeypatch.setattr(vector_search._TopKBuffer, "offer", count_candidates)
    top_scores = -np.sort(-(users.astype(float) @ movies.astype(float).T), axis=1)[
        :, :10
    ]
    np.testing.assert_allclose(search(users, movies, 1.0), top_scores, rtol=1e-12)
    assert sum(candidate_counts) < 0.05 * len(users) * len(movies)


def test_new_user_recommendations_match_brute_force_on_fold_in_vectors(spark, tables):
    vectors = {}
    for user, _, weight, _ in sorted(
        collect_tuples(models.fold_in_users(spark, tables))
    ):
        vectors.setdefault(user, []).append(weight)
    seen = set(connect_duckdb(tables).sql(SEEN_PAIRS).fetchall())
    rated = {movie for _, movie in seen}
    candidates = {
        key: v
        for key, v in connect_duckdb(tables).table("movie_factors").fetchall()
        if key in rated
    }
    assert vectors
    actual = recommendations.recommend_for_new_users(spark, tables)
    assert_same_rows(actual, brute_force_top_k(vectors, candidates, seen, 10))


def test_approx_top_k_is_full_length_high_recall_and_independent_of_partitioning(
    spark, large_tables, configure
):
    exact = (
        connect_duckdb(large_tables)
        .sql(recommendations_sql.RECOMMEND_UNSEEN)
        .fetchall()
    )
    approx = sorted(
        collect_tuples(recommendations.approx_recommend_unseen(spark, large_tables))
    )
    min_scores = {user: score for user, _, _, score in sorted(exact)}
    assert [row[:2] for row in approx] == sorted(row[:2] for row in exact)
    assert (
        0.9 <= np.mean([score >= min_scores[user] for user, _, _, score in approx]) < 1
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    for batch_size, num_partitions in [(100, 2), (2000, 16)]:
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        configure("spark.sql.shuffle.partitions", num_partitions)
        assert (
            sorted(
                collect_tuples(
                    recommendations.approx_recommend_unseen(spark, large_tables)
                )
            )
            == approx
        )


def test_similar_movies_have_highest_cosine_similarity(spark, tables):
    vectors = {
        key: np.array(v)
        for key, v in connect_duckdb(tables).table("movie_factors").fetchall()
    }
    normalized = {
        key: v / np.sqrt((v * v).cumsum()[-1]) for key, v in vectors.items() if v.any()
    }
    expected = brute_force_top_k(
        normalized, normalized, {(key, key) for key in normalized}, 10
    )
    assert_same_rows(recommendations.similar_movies(spark, tables), expected)


@pytest.mark.parametrize(("count", "region_movies"), [(1500, 400), (60, 4), (7, 1)])
def test_similar_movies_match_brute_force_across_regions(frame, count, region_movies):
    vectors = generate_factor_vectors(count, 7)
    vectors[::5], vectors[1::50], vectors[2] = vectors[0], 3 * vectors[0], 0
    movies = dict(
        zip((np.random.default_rng(8).permutation(count) * 2**33 - 5).tolist(), vectors)
    )
    float64_vectors = {
        key: vector.astype(float) for key, vector in movies.items() if vector.any()
    }
    normalized = {
        key: v / np.sqrt((v * v).cumsum()[-1]) for key, v in float64_vectors.items()
    }
    actual = similar_movies(
        frame(movies.items(), "movie_id bigint, features array<float>"),
        region_movies=region_movies,
    )
    expected = brute_force_top_k(
        normalized, normalized, {(key, key) for key in normalized}, 10
    )
    assert sorted(collect_tuples(actual)) == sorted(expected)


def test_comparisons_per_movie_grow_sublinearly_with_catalog_size(monkeypatch):
    pair_counts = []
    original_shortlist = vector_search._shortlist

    def count_pairs(approx_scores, *args):
        pair_counts[-1] += approx_scores.size
        return original_shortlist(approx_scores, *args)

    monkeypatch.setattr(vector_search, "_shortlist", count_pairs)
    for count in (10_000, 40_000):
        vectors = generate_factor_vectors(count, 9).astype(float)
        normalized = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).tolist()
        ids = np.arange(count)
        min_scores = np.full(count, -np.inf)
        movies = pa.table(
            {
                "movie_id": ids,
                "user_id": ids,
                "features": normalized,
                "floor": min_scores,
            }
        )
        pair_counts.append(0)
        vector_search.find_nearest_neighbors(movies, movies, 10)
    assert pair_counts[1] / 40_000 < 1.5 * pair_counts[0] / 10_000
