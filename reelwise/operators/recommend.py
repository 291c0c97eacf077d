"""Recommend each user's top-k unseen movies without cross joining users and movies.

Candidate movies are searched in shards of bounded size. The first shard, usually the only one, is
broadcast and searched within each user partition; see ``vector_search`` for that search and
``movie_shards`` for additional shards. Seen movies are aggregated per shard, so memory stays
bounded even for a user who has rated every movie.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import is_finite
from reelwise.operators import vector_search
from reelwise.operators.factors import FactorModel
from reelwise.operators.frames import (
    collect_if_within_limit,
    fits_broadcast,
    array_or_empty,
)
from reelwise.operators.movie_shards import MovieShards
from reelwise.operators.neighbours import find_nearest_neighbours
from reelwise.operators.ratings import select_distinct_ids, rated_pairs

MOVIES_PER_SHARD = 250_000
USERS_PER_TILE = 100_000
MOVIES_PER_REGION = 100_000
CALIBRATION_USERS = 256

# Serialize the search module with the tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(vector_search)


def _validate_search_params(k: int, recall: float) -> None:
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and recall must be above 0 and at most 1")


class Recommender:
    """Top-k movie search over a factor model. Create it once and reuse it across queries."""

    def __init__(
        self,
        model: FactorModel,
        shard_movies: int = MOVIES_PER_SHARD,
        tile_users: int = USERS_PER_TILE,
    ):
        spark = model.movies.sparkSession
        self._users = model.users.select("user_id", "features")
        movie_factors = model.movies.select("movie_id", "features")
        self._shards = None
        first_shard = collect_if_within_limit(movie_factors, shard_movies)
        if first_shard is None:
            self._shards = MovieShards(
                self._users, movie_factors, shard_movies, tile_users
            )
            first_shard = self._shards.first().toArrow()
        # Sort the ids so searches over the same movies can reuse the seen-movie aggregation.
        self._first_ids = spark.createDataFrame(
            first_shard.select(["movie_id"]).sort_by("movie_id")
        )
        self._first = spark.sparkContext.broadcast(first_shard)

    def for_users(self, user_factors: DataFrame) -> Recommender:
        """Return a copy that looks up user vectors only in ``user_factors``."""
        recommender = copy(self)
        recommender._users = user_factors.select("user_id", "features")
        recommender._shards = self._shards and self._shards.for_users(
            recommender._users
        )
        return recommender

    def lists(
        self,
        seen: DataFrame,
        k: int = 10,
        recall: float = 1.0,
        users: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` movies for each user in ``users`` (default: all users in ``seen``).

        ``users`` must be distinct. ``seen`` holds the user-movie pairs to exclude and may contain
        duplicates. The result has ``user_id`` and ``entries``, an array of ``movie_id`` and
        ``score`` sorted by descending score, then ascending id. The array is empty for users
        without a factor vector.

        The search is exact unless ``recall`` is below 1, in which case it finds approximately that
        fraction of the true top ``k``. Results never depend on partitioning or batching.
        """
        _validate_search_params(k, recall)
        user_factors = self._users
        if users is not None and fits_broadcast(users):
            seen, user_factors = (
                df.join(users, "user_id", "left_semi") for df in (seen, user_factors)
            )
        candidates = F.broadcast(
            self._first_ids.withColumn("candidate", F.col("movie_id"))
        )
        seen_by_user = (
            seen.join(candidates, "movie_id", "left")
            .groupBy("user_id")
            .agg(F.collect_set("candidate").alias("seen"))
        )
        if users is not None:
            seen_by_user = users.join(seen_by_user, "user_id", "left")
        first_shard = self._first
        calibration_sample = self._probes if recall < 1 else None

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return vector_search.search(
                batches, first_shard.value, k, recall, calibration_sample
            )

        recommendations = (
            seen_by_user.join(user_factors, "user_id", "left")
            .withColumns(
                {"features": array_or_empty("features"), "seen": array_or_empty("seen")}
            )
            .withColumn("floor", F.lit(float("-inf")))
            .mapInArrow(search_partition, vector_search.LISTS_SCHEMA)
        )
        return (
            self._shards.improve(recommendations, seen, k)
            if self._shards
            else recommendations
        )

    @cached_property
    def _probes(self) -> pa.RecordBatch | None:
        """A small sample of the model's users, selected by id hash, for calibrating the search."""
        sampled_users = self._users.orderBy(F.xxhash64("user_id")).limit(
            CALIBRATION_USERS
        )
        default_exprs = (
            "CAST(array() AS array<bigint>) AS seen",
            "double('-inf') AS floor",
        )
        table = sampled_users.selectExpr("features", *default_exprs).toArrow()
        return next(iter(table.combine_chunks().to_batches()), None)


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode ``entries`` into rows of ``user_id``, ``rec_rank``, ``movie_id`` and ``score``."""
    return recommendations.select("user_id", F.posexplode("entries")).select(
        "user_id", (F.col("pos") + 1).alias("rec_rank"), "col.movie_id", "col.score"
    )


def recommend_unseen(
    model: FactorModel,
    ratings: DataFrame,
    k: int = 10,
    recall: float = 1.0,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` movies among those with finite ratings from other users only.

    Covers the ``user_id`` values in ``users``, or by default every user with a finite rating.
    """
    seen = rated_pairs(ratings)
    target_users = None if users is None else select_distinct_ids(users, "user_id")
    return Recommender(model.only_movies(seen)).lists(seen, k, recall, target_users)


def similar_movies(
    movies: DataFrame,
    k: int = 10,
    recall: float = 1.0,
    region_movies: int = MOVIES_PER_REGION,
) -> DataFrame:
    """Return the top ``k`` neighbours by cosine similarity of each movie with non-zero ``features``.

    Reuses the recommendation search by treating each L2-normalised movie vector as a user who has
    seen only that movie. Inputs with more than ``region_movies`` movies use the region-partitioned
    search instead, which is exact regardless of ``recall``.
    """
    _validate_search_params(k, recall)
    squared_norm = F.aggregate(
        "features", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    unit_vectors = (
        movies.withColumn("length", F.sqrt(squared_norm))
        .filter((F.col("length") > 0) & is_finite(F.col("length")))
        .selectExpr("movie_id", "transform(features, x -> x / length) AS features")
    )
    if unit_vectors.limit(region_movies + 1).count() > region_movies:
        neighbours = find_nearest_neighbours(unit_vectors, k, region_movies)
    else:
        model = FactorModel(unit_vectors.toDF("user_id", "features"), unit_vectors)
        self_pairs = unit_vectors.select(F.col("movie_id").alias("user_id"), "movie_id")
        neighbours = Recommender(model).lists(self_pairs, k, recall)
    return explode_recommendations(neighbours).toDF(
        "movie_id", "place", "similar_id", "similarity"
    )
