"""Sharded top-k recommendation search for movie factors that are too large to broadcast.

Each vector is decomposed into its projection onto the mean user direction, ``along``, and the norm
of the residual, ``across``. Movie vectors are taken relative to their centroid. Then, for any user
and movie,

    score <= user . centroid + user.along * movie.along + user.across * movie.across.

Movies are sorted by this upper bound for a typical user (the ``promise`` column) and split into
shards, so the first shard contains nearly all recommendations. A user's k-th best score in that
shard becomes a pruning threshold: the user is shuffled only to the remaining shards whose upper
bound reaches it. Those shards are searched in groups of increasing size, and the results of each
group raise the threshold for the next.
"""

from __future__ import annotations

import json
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators import vector_search
from reelwise.operators.factors import vector_length
from reelwise.operators.frames import fits_broadcast, array_or_empty
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import add_row_index
from reelwise.scratch import materialize, drop_materialized

_BATCH_USERS = 10_000
_WAVE_GROWTH = 3


def _mean_vector(vectors: DataFrame, rank: int) -> np.ndarray:
    means = vectors.agg(
        *[F.zeroifnull(F.avg(F.col("features")[i])) for i in range(rank)]
    )
    return np.array(means.first(), dtype=float)


def _dot_with_features(vector: np.ndarray) -> Column:
    """Return the dot product of ``features`` with a constant vector."""
    return sum(F.col("features")[i] * float(weight) for i, weight in enumerate(vector))


def _with_orthogonal_decomposition(
    vectors: DataFrame, origin: np.ndarray, direction: np.ndarray
) -> DataFrame:
    """Project ``features - origin`` onto the unit vector ``direction``.

    Add the scalar projection as ``along`` and the norm of the residual as ``across``.
    """
    residual = [
        F.col("features")[i] - float(origin[i]) - F.col("along") * float(direction[i])
        for i in range(len(origin))
    ]
    return vectors.withColumn(
        "along", _dot_with_features(direction) - float(origin @ direction)
    ).withColumn("across", F.sqrt(sum(component * component for component in residual)))


def merge_top_k_entries(lists: DataFrame, k: int) -> DataFrame:
    """Merge each user's lists, at most one per shard, and keep the top ``k`` entries."""
    sortable = F.transform(
        F.flatten(F.collect_list("entries")),
        lambda entry: F.struct((-entry["score"]).alias("order"), entry.alias("entry")),
    )
    top_k = F.slice(F.sort_array(sortable), 1, k)["entry"]
    return lists.groupBy("user_id").agg(top_k.alias("entries"))


class MovieShards:
    """Movie vectors materialized in shards of size ``shard_movies``, by descending ``promise``."""

    def __init__(
        self, users: DataFrame, movies: DataFrame, shard_movies: int, tile_users: int
    ):
        movies = materialize(movies, "candidates")
        rank = vector_length(movies)
        centroid, direction = _mean_vector(movies, rank), _mean_vector(users, rank)
        direction = (
            direction / np.linalg.norm(direction)
            if direction.any()
            else np.eye(rank)[0]
        )
        ratio_expr = F.zeroifnull(F.try_divide(F.avg("across"), F.avg(F.abs("along"))))
        residual_ratio = (
            _with_orthogonal_decomposition(users, np.zeros(rank), direction)
            .agg(ratio_expr)
            .first()[0]
        )

        def with_upper_bound_terms(vectors: DataFrame) -> DataFrame:
            # In terms of a movie's promise, the bound is base + along * promise + excess * across.
            excess = F.greatest(
                F.col("across") - residual_ratio * F.col("along"), F.lit(0.0)
            )
            decomposed = _with_orthogonal_decomposition(
                vectors, np.zeros(rank), direction
            )
            return decomposed.withColumns(
                {"base": _dot_with_features(centroid), "excess": excess}
            )

        self._with_ceiling_terms = with_upper_bound_terms
        self._users = with_upper_bound_terms(users)
        movies_with_bounds = _with_orthogonal_decomposition(
            movies, centroid, direction
        ).withColumn("promise", F.col("along") + residual_ratio * F.col("across"))
        ranked = add_row_index(
            movies_with_bounds, [F.desc("promise"), "movie_id"], "position"
        )
        self._movies = materialize(
            ranked.withColumn("shard", F.expr(f"position div {shard_movies}")), "shards"
        )
        self._later = self._movies.filter(F.col("shard") > 0)
        self._count, self._extents = self._measure_later_shards()
        self._tile_users = tile_users

    def for_users(self, user_factors: DataFrame) -> MovieShards:
        """Return a copy that reuses the same shards for only the users in ``user_factors``."""
        restricted = copy(self)
        restricted._users = self._with_ceiling_terms(user_factors)
        return restricted

    def first(self) -> DataFrame:
        """Return the first shard, which has the highest score bounds for a typical user."""
        return self._movies.filter(F.col("shard") == 0).select("movie_id", "features")

    def waves(self) -> list[range]:
        """Return the ids of the remaining shards, in the groups in which they are searched."""
        groups, start = [], 1
        while start < self._count:
            groups.append(
                range(start, min(start + _WAVE_GROWTH ** len(groups), self._count))
            )
            start = groups[-1].stop
        return groups

    def improve(self, lists: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        """Merge the first shard's ``lists`` with the top results from the remaining shards."""

        def search(query_users: pa.Table, candidates: pa.Table) -> pa.Table:
            batches = query_users.combine_chunks().to_batches(_BATCH_USERS)
            return pa.Table.from_batches(vector_search.search(batches, candidates, k))

        lists = materialize(lists, "lists")
        for shard_range in self.waves():
            user_shards = materialize(self.visits(lists, k, shard_range), "visits")
            if not user_shards.isEmpty():
                users, movies = self._tiles(user_shards, seen)
                shard_lists = (
                    users.groupBy("shard", "tile")
                    .cogroup(movies.groupBy("shard", "tile"))
                    .applyInArrow(search, vector_search.LISTS_SCHEMA)
                    .filter(F.size("entries") > 0)
                )
                merged = materialize(
                    merge_top_k_entries(lists.unionByName(shard_lists), k), "lists"
                )
                drop_materialized(lists)
                lists = merged
            drop_materialized(user_shards)
        return lists

    def visits(
        self, lists: DataFrame, k: int, shard_range: range | None = None
    ) -> DataFrame:
        """Return one row per user and shard that could improve the user's top ``k`` list.

        Only shards in ``shard_range`` are considered, by default all but the first.
        """
        shard_range = shard_range or range(1, self._count)

        def could_improve(shard: Column) -> Column:
            terms = [
                F.col("base"),
                F.greatest(
                    F.col("along") * shard["least"], F.col("along") * shard["most"]
                ),
                F.col("excess") * shard["widest"],
            ]
            upper_bound = sum(
                term + vector_search.MARGIN * F.abs(term) for term in terms
            )
            return upper_bound >= F.col("floor")

        threshold = F.coalesce(F.get("entries", k - 1)["score"], F.lit(float("-inf")))
        shards = F.filter(
            F.slice(self._extents, shard_range.start, len(shard_range)), could_improve
        )["shard"]
        return (
            lists.select("user_id", threshold.alias("floor"))
            .join(self._users, "user_id")
            .select("user_id", "floor", F.explode(shards).alias("shard"))
        )

    def _measure_later_shards(self) -> tuple[int, Column]:
        """Return the total shard count and a literal array of the remaining shards' bound terms."""
        shard_stats = self._later.groupBy("shard").agg(
            F.min("promise").alias("least"),
            F.max("promise").alias("most"),
            F.max("across").alias("widest"),
        )
        rows = [row.asDict() for row in sorted(shard_stats.collect())]
        array_type = f"array<{shard_stats.schema.simpleString()}>"
        return len(rows) + 1, F.from_json(F.lit(json.dumps(rows)), array_type)

    def _tiles(
        self, user_shards: DataFrame, seen: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Hash each shard's users into tiles of bounded size, and replicate the shard to each."""
        # Safe to broadcast: this table has one row per shard.
        tile_counts = F.broadcast(
            user_shards.groupBy("shard").agg(
                F.ceil(F.count("*") / self._tile_users).alias("tiles")
            )
        )
        if fits_broadcast(user_shards.select("user_id")):
            seen = seen.join(user_shards, "user_id", "left_semi")
        movie_to_shard = self._later.select("movie_id", "shard").join(
            tile_counts, "shard", "left_semi"
        )
        seen_in_shard = (
            lookup_join(seen, movie_to_shard, "movie_id")
            .groupBy("user_id", "shard")
            .agg(F.collect_set("movie_id").alias("seen"))
        )
        users = (
            user_shards.join(seen_in_shard, ["user_id", "shard"], "left")
            .withColumn("seen", array_or_empty("seen"))
            .join(self._users.select("user_id", "features"), "user_id")
            .join(tile_counts, "shard")
            .withColumn("tile", F.pmod(F.xxhash64("user_id"), F.col("tiles")))
        )
        movies = self._later.join(tile_counts, "shard").select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
            "movie_id",
            "features",
        )
        return users, movies
