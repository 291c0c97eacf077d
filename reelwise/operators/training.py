"""Train a matrix factorization model from scratch with alternating least squares (ALS)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.operators import least_squares
from reelwise.operators.factors import FactorModel
from reelwise.operators.ratings import select_distinct_ids


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for explicit-feedback ALS. The defaults match those used by the service."""

    rank: int = 10
    iterations: int = 5
    reg_param: float = least_squares.REG_PARAM
    seed: int = 42


def train_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a model to cleaned ratings, which should be materialized. Empty input yields no factors.

    The result depends only on the ratings and settings, regardless of data volume or partitioning.
    MLlib's ALS is not used because it only supports 32-bit ids, never splits skewed user or movie
    keys, and seeds its initial factors per block.
    """
    ratings = ratings.select(*schemas.RATING_KEY_COLUMNS, "rating")
    initial_factors = init_movie_factors(
        select_distinct_ids(ratings, "movie_id"), settings
    )
    fitted = least_squares.refit(
        ratings, initial_factors, settings.iterations, settings.reg_param
    )
    return FactorModel(
        schemas.conform_to_schema(fitted.users, schemas.USER_FACTORS),
        schemas.conform_to_schema(fitted.movies, schemas.MOVIE_FACTORS),
    )


def init_movie_factors(movies: DataFrame, settings: AlsSettings) -> DataFrame:
    """Add an initial ``features`` vector for each ``movie_id``.

    The constant first component lets the first iteration learn each user's mean rating. The others
    lie between -0.2 and 0.2 and are hash-based, so they are deterministic across task retries.
    """
    noise_exprs = [
        f"xxhash64({settings.seed}, {component}, movie_id) / power(2, 63) * 0.2"
        for component in range(1, settings.rank)
    ]
    return movies.withColumn("features", F.array(F.lit(1.0), *map(F.expr, noise_exprs)))
