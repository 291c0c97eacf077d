"""Matrix factorization model, rating prediction and evaluation metrics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import dot, root_mean_square
from reelwise.operators.catalog import distinct_movie_genres
from reelwise.operators.frames import all_not_null
from reelwise.operators.joins import JoinGrid, KeySkew, lookup_join
from reelwise.operators.ratings import (
    TEST,
    select_distinct_ids,
    rated_pairs,
    filter_training_rows,
)


@dataclass(frozen=True)
class FactorModel:
    """A factorization model with one ``features`` vector per ``user_id`` and per ``movie_id``.

    A predicted rating is the dot product of the two vectors. It is not clipped to the rating scale.
    """

    users: DataFrame
    movies: DataFrame

    @cached_property
    def rank(self) -> int:
        """The number of latent factors."""
        return vector_length(self.movies)

    def only_movies(self, df: DataFrame) -> FactorModel:
        """Return a model restricted to the movies whose ``movie_id`` appears in ``df``."""
        filtered_movies = self.movies.join(
            select_distinct_ids(df, "movie_id"), "movie_id", "left_semi"
        )
        return FactorModel(self.users, filtered_movies)

    def sides(self) -> list[tuple[str, str, DataFrame]]:
        """Return the name, key column and vectors for the user and movie sides."""
        return [("user", "user_id", self.users), ("movie", "movie_id", self.movies)]


def vector_length(vectors: DataFrame) -> int:
    """Return the length shared by all ``features`` vectors, or 1 if the DataFrame is empty."""
    first_row = vectors.select(F.size("features")).first()
    return first_row[0] if first_row else 1


def score_pairs(
    pairs: DataFrame,
    model: FactorModel,
    keep_unscored: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``prediction``. Rows missing a vector are dropped, or get null if ``keep_unscored``.

    If ``pairs`` is expensive to compute, pass a ``source`` table to scan for hot keys instead.
    """
    how = "left" if keep_unscored else "inner"
    source = pairs if source is None else source
    lookups = {
        key: vectors.select(key, F.col("features").alias(f"_{side}"))
        for side, key, vectors in model.sides()
    }
    skews = {key: KeySkew(source, key) for key in lookups}
    scored = pairs
    if grid := JoinGrid.if_cheaper(pairs, lookups, skews):
        scored = grid.deal(
            pairs if keep_unscored else pairs.filter(all_not_null(*lookups))
        )
    for key, lookup in lookups.items():
        scored = lookup_join(
            scored, lookup, key, how, skews[key], hashed=bool(grid), grid=grid
        )
    return scored.select(
        *pairs.columns, dot("_user", "_movie", model.rank).alias("prediction")
    )


def aggregate_errors(scored: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute additive error statistics: row count, scored row count and sum of squared errors."""
    error = F.col("rating") - F.col("prediction")
    return scored.groupBy(*group_by).agg(
        F.count("*").alias("rating_count"),
        F.count("prediction").alias("scored_count"),
        F.sum(error * error).alias("squared_error"),
    )


def with_rmse(error_stats: DataFrame) -> DataFrame:
    """Replace the ``squared_error`` column from :func:`aggregate_errors` with ``rmse``."""
    mse = F.try_divide("squared_error", "scored_count")
    return error_stats.withColumn("rmse", F.sqrt(mse)).drop("squared_error")


def rmse(scored: DataFrame) -> DataFrame:
    """Return the row counts and RMSE. The RMSE is null if no rows were scored."""
    return with_rmse(aggregate_errors(scored))


def rmse_by_genre(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean rating, mean prediction and RMSE of the scored rows for each genre."""
    error = F.col("rating") - F.col("prediction")
    per_movie = scored.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("ratings"),
        F.sum("prediction").alias("predictions"),
        F.sum(error * error).alias("squares"),
    )
    count = F.sum("n")
    return (
        per_movie.join(distinct_movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            count.alias("scored_count"),
            (F.sum("ratings") / count).alias("avg_rating"),
            (F.sum("predictions") / count).alias("avg_prediction"),
            F.sqrt(F.sum("squares") / count).alias("rmse"),
        )
    )


def holdout_metrics(
    split_ratings: DataFrame, model: FactorModel, *group_by: str
) -> DataFrame:
    """Compute test metrics for a model fitted on the training rows of ``split_ratings``.

    ``baseline_rmse`` is the error of always predicting the overall training mean, on the same rows
    as ``rmse``. Both are null if no held-out row can be scored.
    """
    train = filter_training_rows(split_ratings)
    train_mean = train.agg(F.avg("rating")).first()[0]
    is_test = F.col("split_name") == TEST
    rating = F.col("rating")
    prediction = F.col("prediction")
    return (
        score_pairs(split_ratings.filter(is_test), model, keep_unscored=True)
        .unionByName(train, allowMissingColumns=True)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("rating_count"),
            F.count_if(is_test).alias("test_count"),
            F.count(prediction).alias("scored_count"),
            root_mean_square(rating - prediction).alias("rmse"),
            root_mean_square(F.when(prediction.isNotNull(), rating - train_mean)).alias(
                "baseline_rmse"
            ),
        )
    )


def rated_entities(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Return the rating count and ``features`` (if any) per user and movie, given distinct pairs."""
    users, movies = (
        pairs.groupBy(key)
        .agg(F.count("*").alias("rating_count"))
        .join(vectors, key, "left")
        .withColumnRenamed(key, "entity_id")
        .select(F.lit(side).alias("side"), "entity_id", "rating_count", "features")
        for side, key, vectors in model.sides()
    )
    return users.unionByName(movies)


def model_coverage(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Flag whether the model has a vector for each user and movie in ``ratings``."""
    # Replace the vectors with a flag to keep them out of the scan and the shuffle.
    flag_model = FactorModel(
        *(df.withColumn("features", F.lit(True)) for *_, df in model.sides())
    )
    entities = rated_entities(rated_pairs(ratings).distinct(), flag_model)
    return entities.withColumn("has_vector", F.col("features").isNotNull()).drop(
        "features"
    )


def candidate_counts(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Count each user's seen movies, unseen candidates and scorable candidates.

    Candidates are counted as all rated movies minus the user's own, without enumerating them.
    """
    pairs = rated_pairs(ratings)
    scorable_movies = model.movies.select("movie_id", F.lit(True).alias("scorable"))
    counts = F.struct(
        F.count("*").alias("movies"), F.count("scorable").alias("scorable")
    )
    totals = (
        pairs.select("movie_id")
        .distinct()
        .join(scorable_movies, "movie_id", "left")
        .agg(counts)
    )
    per_user = (
        lookup_join(
            pairs.distinct(),
            scorable_movies,
            "movie_id",
            "left",
            KeySkew(pairs, "movie_id"),
        )
        .groupBy("user_id")
        .agg(counts.alias("seen"))
        .join(
            model.users.select("user_id", F.lit(True).alias("known")), "user_id", "left"
        )
        .withColumn("pool", totals.scalar())
    )
    scorable_count = F.when(
        F.col("known"), F.col("pool.scorable") - F.col("seen.scorable")
    ).otherwise(0)
    return per_user.select(
        "user_id",
        F.col("seen.movies").alias("seen_count"),
        (F.col("pool.movies") - F.col("seen.movies")).alias("candidate_count"),
        scorable_count.alias("scorable_count"),
    )
