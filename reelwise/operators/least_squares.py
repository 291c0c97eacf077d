"""Fit user or movie factors given fixed factors for the other side, which MLlib does not support.

A vector with ``n`` ratings minimises its squared errors plus ``reg_param * n`` times its squared
norm, as in MLlib's ALS. The solver only needs a few sums of products, which are partially
aggregated before the shuffle, so no task ever holds all the ratings of a popular movie.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators import block_equations, normal_equations
from reelwise.operators.block_equations import PARCELS_SCHEMA
from reelwise.operators.factors import FactorModel, vector_length
from reelwise.operators.frames import collect_if_within_limit, create_local_df
from reelwise.operators.joins import KeySkew, lookup_join
from reelwise.operators.normal_equations import LeastSquaresSolver
from reelwise.operators.ratings import clean_ratings, select_distinct_ids
from reelwise.schemas import RATING_KEY_COLUMNS
from reelwise.scratch import materialize, drop_materialized

REG_PARAM = 0.01
MAX_BROADCAST_MOVIES = 100_000
# Approximate per-block limit on the ratings processed and on the values in its vectors or sums.
BLOCK_SIZE = 64_000_000

_OTHER_SIDE = {"user_id": "movie_id", "movie_id": "user_id"}
_USERS_SCHEMA = "user_id bigint, features array<double>"
# More blocks increase parallelism, but each block needs its own copies of the vectors.
_MIN_BLOCKS = 6

# Pickle the solver modules by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(normal_equations)
cloudpickle.register_pickle_by_value(block_equations)


def _sum_and_solve(
    df: DataFrame,
    key: str,
    count_expr: str,
    product_exprs: Iterable[str],
    solver: LeastSquaresSolver,
) -> DataFrame:
    """Sum the count and product SQL expressions per key, then solve for the factor vectors."""
    sums = F.expr(
        "array(" + ", ".join(f"sum({product})" for product in product_exprs) + ")"
    )
    totals = df.groupBy(key).agg(
        F.expr(f"sum({count_expr}) AS rating_count"), sums.alias("products")
    )
    schema = f"{key} bigint, rating_count bigint, features array<double>, squared_error double"
    return totals.mapInArrow(solver.solve_batches, schema)


def _fit_side(
    ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    solver: LeastSquaresSolver,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Fit a vector for each ``key``, using its ratings that have a match in ``fixed_factors``."""
    join_key = _OTHER_SIDE[key]
    joined = lookup_join(
        ratings.select(*RATING_KEY_COLUMNS, "rating"),
        fixed_factors.select(join_key, "features"),
        join_key,
        skew=skew,
    )
    components = [f"double(features[{i}])" for i in range(solver.rank)] + ["rating"]
    terms = joined.selectExpr(
        key, *[f"{expr} AS x{i}" for i, expr in enumerate(components)]
    )
    return _sum_and_solve(
        terms, key, "1", [f"x{i} * x{j}" for i, j in solver.pairs], solver
    )


def fold_in_users(
    ratings: DataFrame, model: FactorModel, reg_param: float = REG_PARAM
) -> DataFrame:
    """Fit factors for users missing from the model, using their current ratings of its movies."""
    new_user_ratings = lookup_join(
        ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    solver = LeastSquaresSolver(model.rank, reg_param)
    skew = KeySkew(ratings, "movie_id")
    fitted = _fit_side(
        clean_ratings(new_user_ratings), "user_id", model.movies, solver, skew
    )
    return fitted.select("user_id", "features", "rating_count")


def with_new_users(
    ratings: DataFrame, model: FactorModel, reg_param: float = REG_PARAM
) -> FactorModel:
    """Return the model with new users folded in and all existing factors unchanged."""
    new_users = fold_in_users(ratings, model, reg_param).to(model.users.schema)
    return FactorModel(model.users.unionByName(new_users), model.movies)


@dataclass(frozen=True)
class AlsIteration:
    """Double-precision factors after refitting all users and then all movies."""

    users: DataFrame
    movies: DataFrame

    def model(self) -> FactorModel:
        """Return the factors as a :class:`FactorModel`."""
        return FactorModel(
            self.users.select("user_id", "features"),
            self.movies.select("movie_id", "features"),
        )

    def train_rmse(self) -> float | None:
        """Compute the training RMSE without rescanning the ratings."""
        return self.movies.agg(
            F.sqrt(F.sum("squared_error") / F.sum("rating_count"))
        ).first()[0]


def iterate_als(
    cleaned_ratings: DataFrame,
    movies: DataFrame,
    reg_param: float = REG_PARAM,
    broadcast_movies: int = MAX_BROADCAST_MOVIES,
    block_size: int = BLOCK_SIZE,
) -> Iterator[AlsIteration]:
    """Yield ALS iterations indefinitely, starting from the factors in ``movies``.

    ``cleaned_ratings`` should be materialized. Ratings of movies without factors are ignored.
    Lineage is truncated between iterations, so losing an executor recomputes only part of one
    iteration. An iteration's factors remain readable until the next iteration is requested.
    """
    rated_movie_ids = select_distinct_ids(cleaned_ratings, "movie_id")
    initial_factors = movies.join(rated_movie_ids, "movie_id", "left_semi").select(
        "movie_id", "features"
    )
    collected_factors = collect_if_within_limit(initial_factors, broadcast_movies)
    if collected_factors is None:
        return _iterate_block_als(cleaned_ratings, movies, reg_param, block_size)
    return _iterate_broadcast_als(cleaned_ratings, collected_factors, reg_param)


def _group_ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into a ``ratings`` array."""
    entry = F.struct("movie_id", "rating")
    return ratings.groupBy("user_id").agg(F.collect_list(entry).alias("ratings"))


def _block_count(total: int, block_size: int) -> int:
    return max(math.ceil(total / block_size), _MIN_BLOCKS)


def _partition_by_block(
    movies: DataFrame, packed_batches: DataFrame, num_blocks: int
) -> DataFrame:
    """Repartition by ``block``, sorting each block's packed ``movies`` before its other batches."""
    packed_movies = movies.mapInArrow(block_equations.pack_by_block, PARCELS_SCHEMA)
    return (
        packed_movies.withColumn("lead", F.lit(True))
        .unionByName(packed_batches.withColumn("lead", F.lit(False)))
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions(F.desc("lead"))
    )


def _iterate_block_als(
    cleaned_ratings: DataFrame,
    initial_factors: DataFrame,
    reg_param: float,
    block_size: int,
) -> Iterator[AlsIteration]:
    """Yield ALS iterations over user and movie blocks, for any number of movies.

    Ratings are grouped by user and assigned to blocks once. Iterations never join them to the
    factors, because each movie stores its ``readers``, the user blocks that need its vector. See
    ``block_equations`` for details.
    """
    initial_factors = materialize(
        initial_factors.select("movie_id", "features"), "vectors"
    )
    solver = LeastSquaresSolver(vector_length(initial_factors), reg_param)
    movie_count = initial_factors.count()
    # If a block cannot hold all the movie vectors, size it for one vector per rating.
    values_per_rating = 1 if movie_count * solver.rank <= block_size else solver.rank
    num_user_blocks = _block_count(
        cleaned_ratings.count() * values_per_rating, block_size
    )
    num_movie_blocks = _block_count(movie_count * len(solver.pairs), block_size)

    ratings = cleaned_ratings.selectExpr(
        "bigint(user_id)", "bigint(movie_id)", "double(rating)"
    )
    pack_round_robin = partial(block_equations.pack_in_turn, num_user_blocks)
    user_ratings = materialize(
        _group_ratings_by_user(ratings).mapInArrow(pack_round_robin, PARCELS_SCHEMA),
        "histories",
    )
    routing_table = (
        user_ratings.mapInArrow(
            block_equations.count_uses, "movie_id bigint, block int, uses bigint"
        )
        .repartition("movie_id")
        .groupBy("movie_id", "block")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("movie_id")
        .agg(F.collect_list(F.struct("block", "uses")).alias("readers"))
    )
    movies = materialize(routing_table.join(initial_factors, "movie_id"), "vectors")
    drop_materialized(initial_factors)

    movie_block = F.pmod(F.xxhash64("movie_id"), F.lit(num_movie_blocks)).cast("int")
    compute_partial_sums = partial(
        block_equations.movie_shares, solver, block_size // len(solver.pairs)
    )
    while True:
        replicated = movies.select(
            "movie_id", "features", movie_block.alias("home"), F.inline("readers")
        )
        by_user = _partition_by_block(replicated, user_ratings, num_user_blocks)
        users = by_user.mapInArrow(
            partial(block_equations.user_vectors, solver), _USERS_SCHEMA
        )
        movies_with_block = movies.select(
            "movie_id", "readers", movie_block.alias("block")
        )
        by_movie = _partition_by_block(
            movies_with_block,
            by_user.mapInArrow(compute_partial_sums, PARCELS_SCHEMA),
            num_movie_blocks,
        )
        fitted = by_movie.mapInArrow(
            partial(block_equations.movie_vectors, solver),
            "movie_id bigint, readers array<struct<block: int, uses: bigint>>, "
            "rating_count bigint, features array<double>, squared_error double",
        )
        previous_movies = movies
        movies = materialize(fitted, "vectors")
        yield AlsIteration(users, movies.drop("readers"))
        drop_materialized(previous_movies)


def _iterate_broadcast_als(
    cleaned_ratings: DataFrame, movies: pa.Table, reg_param: float
) -> Iterator[AlsIteration]:
    """Yield ALS iterations using broadcast movie factors.

    The broadcast limit also bounds the number of ratings per user. Ratings are grouped by user
    once. Each iteration is then a single scan in which every task fits its users and computes
    partial sums per movie; only those sums are shuffled.
    """
    spark = cleaned_ratings.sparkSession
    solver = LeastSquaresSolver(
        len(movies["features"][0]) if len(movies) else 1, reg_param
    )
    movie_ids = F.broadcast(spark.createDataFrame(movies.select(["movie_id"])))
    user_ratings = materialize(
        _group_ratings_by_user(
            cleaned_ratings.join(movie_ids, "movie_id", "left_semi")
        ),
        "histories",
    )
    product_exprs = [f"products[{i}]" for i in range(len(solver.pairs))]

    def run_iteration(fixed_factors: pa.Table) -> tuple[DataFrame, pa.Table]:
        broadcast_factors = spark.sparkContext.broadcast(
            fixed_factors.sort_by("movie_id")
        )
        users = user_ratings.mapInArrow(
            lambda batches: solver.user_vectors(batches, broadcast_factors.value),
            _USERS_SCHEMA,
        )
        partial_sums = user_ratings.mapInArrow(
            lambda batches: solver.movie_products(batches, broadcast_factors.value),
            "movie_id bigint, rating_count bigint, products array<double>",
        )
        return (
            users,
            _sum_and_solve(
                partial_sums, "movie_id", "rating_count", product_exprs, solver
            ).toArrow(),
        )

    while True:
        users, movies = run_iteration(movies)
        yield AlsIteration(users, spark.createDataFrame(movies))


def refit(
    cleaned_ratings: DataFrame,
    movies: DataFrame,
    num_iterations: int = 5,
    reg_param: float = REG_PARAM,
) -> FactorModel:
    """Refit the model deterministically, running ``num_iterations`` of ALS from ``movies``."""
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    return next(
        islice(
            iterate_als(cleaned_ratings, movies, reg_param), num_iterations - 1, None
        )
    ).model()


def learning_curve(
    cleaned_ratings: DataFrame,
    movies: DataFrame,
    min_gain: float = 0.01,
    max_iterations: int = 20,
    reg_param: float = REG_PARAM,
) -> DataFrame:
    """Return the training RMSE per iteration, until its relative drop is at most ``min_gain``."""
    curve, previous_rmse = [], None
    for number, iteration in enumerate(
        islice(iterate_als(cleaned_ratings, movies, reg_param), max_iterations), 1
    ):
        rmse = iteration.train_rmse()
        if rmse is None:
            break
        converged = previous_rmse is not None and rmse >= (1 - min_gain) * previous_rmse
        curve.append((number, rmse, converged))
        if converged:
            break
        previous_rmse = rmse
    schema = "sweep_no int, train_rmse double, converged boolean"
    return create_local_df(cleaned_ratings.sparkSession, curve, schema)
