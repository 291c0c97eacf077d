"""Queries that evaluate or extend the stored model, or train new models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs import promotion
from reelwise.jobs.training import materialize_cleaned_ratings, train_with_holdout, tune
from reelwise.operators import factors, least_squares
from reelwise.operators.ratings import clean_ratings
from reelwise.operators.training import train_als
from reelwise.scratch import scratch_folder
from reelwise.sources.models import read_factor_tables, save_model
from reelwise.sources.tables import read_table, read_tables


def _read_rating_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_log")


def _score_rating_log(
    spark: SparkSession, folder: str, keep_unscored: bool
) -> DataFrame:
    log = _read_rating_log(spark, folder)
    model = read_factor_tables(spark, folder)
    return factors.score_pairs(clean_ratings(log), model, keep_unscored, source=log)


def _load_warm_start_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return materialize_cleaned_ratings(_read_rating_log(spark, folder)), read_table(
        spark, folder, "movie_factors"
    )


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List the log's users and movies, flagging whether the stored model can score each."""
    return factors.model_coverage(
        _read_rating_log(spark, folder), read_factor_tables(spark, folder)
    )


def unseen_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unseen candidate movies for each user."""
    return factors.candidate_counts(
        _read_rating_log(spark, folder), read_factor_tables(spark, folder)
    )


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored model's prediction for every historical rating that it can score."""
    history = read_table(spark, folder, "ratings").drop("rated_at")
    return factors.score_pairs(history, read_factor_tables(spark, folder))


def stored_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's RMSE on the cleaned log."""
    return factors.rmse(_score_rating_log(spark, folder, keep_unscored=True))


def rmse_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's RMSE per genre on the cleaned log."""
    scored = _score_rating_log(spark, folder, keep_unscored=False)
    return factors.rmse_by_genre(scored, read_table(spark, folder, "movies"))


def fold_in_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute factors for users missing from the stored model, with one row per component."""
    new_user_factors = least_squares.fold_in_users(
        _read_rating_log(spark, folder), read_factor_tables(spark, folder)
    )
    return new_user_factors.select(
        "user_id",
        F.posexplode("features").alias("component_no", "weight"),
        "rating_count",
    )


def refit_from_stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run five iterations from the stored movie factors, save the model and return fitted ratings."""
    cleaned, movie_factors = _load_warm_start_inputs(spark, folder)
    model = save_model(
        least_squares.refit(cleaned, movie_factors), scratch_folder(spark, "model")
    )
    return factors.score_pairs(cleaned, model)


def refit_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Refit from the stored movie factors to convergence and return training error per iteration."""
    return least_squares.learning_curve(*_load_warm_start_inputs(spark, folder))


def fit_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model to the full cleaned log, save it, and list the saved factor vectors."""
    cleaned = materialize_cleaned_ratings(_read_rating_log(spark, folder))
    model = save_model(train_als(cleaned), scratch_folder(spark, "model"))
    return factors.rated_entities(cleaned, model)


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of the cleaned log and score both the training and holdout sets."""
    split, model = train_with_holdout(
        _read_rating_log(spark, folder), scratch_folder(spark, "model")
    )
    return factors.score_pairs(split, model, keep_unscored=True)


def holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a new model's holdout RMSE with a baseline that always predicts the mean."""
    split, model = train_with_holdout(
        _read_rating_log(spark, folder), scratch_folder(spark, "model")
    )
    return factors.holdout_metrics(split, model)


def tune_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run a grid search over two ranks and two regularization strengths, and save the best model."""
    return tune(_read_rating_log(spark, folder), scratch_folder(spark, "model"))


def train_on_history_and_log(spark: SparkSession, folder: str) -> DataFrame:
    """Train one model on both sources and report its holdout error per source."""
    history, log = read_tables(spark, folder, "ratings", "rating_log")
    # For a rating present in both sources, deduplication keeps the greater origin, which is "log".
    combined = history.withColumn("origin", F.lit("history")).unionByName(
        log.withColumn("origin", F.lit("log"))
    )
    split, model = train_with_holdout(combined, scratch_folder(spark, "model"))
    return factors.holdout_metrics(split, model, "origin")


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on the older ratings and promote the result over a copy of the stored model if better."""
    path = scratch_folder(spark, "model")
    save_model(read_factor_tables(spark, folder), path)
    return promotion.retrain_and_promote(_read_rating_log(spark, folder), path)
