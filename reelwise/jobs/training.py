"""Train a model, evaluate it on held-out ratings and publish its recommendations."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from reelwise.jobs.publishing import publish_recommendations
from reelwise.operators.factors import FactorModel, holdout_metrics, rmse, score_pairs
from reelwise.operators.frames import create_local_df
from reelwise.operators.ratings import (
    clean_ratings,
    split_ratings,
    filter_training_rows,
)
from reelwise.operators.training import AlsSettings, train_als
from reelwise.scratch import materialize, scratch_folder
from reelwise.session import run_concurrently
from reelwise.sources.key_value import ClientFactory
from reelwise.sources.keyed_tables import KeyedTable
from reelwise.sources.logs import AppendTable
from reelwise.sources.models import save_model

logger = logging.getLogger(__name__)

# Default hyperparameter grid.
RANKS = (5, 10)
REG_PARAMS = (0.01, 0.1)


def materialize_cleaned_ratings(ratings: DataFrame) -> DataFrame:
    """Clean and materialize the ratings, since training makes many passes over them."""
    return materialize(clean_ratings(ratings).drop("rated_at"), "cleaned")


def train_with_holdout(
    ratings: DataFrame, model_path: str, settings: AlsSettings = AlsSettings()
) -> tuple[DataFrame, FactorModel]:
    """Clean and split the ratings, fit a model on the training split and save it.

    Returns the cleaned ratings with their ``split_name``, and the saved model.
    """
    split_df = split_ratings(materialize_cleaned_ratings(ratings), seed=settings.seed)
    return split_df, save_model(
        train_als(filter_training_rows(split_df), settings), model_path
    )


def train_and_publish(
    ratings_log: AppendTable,
    model_path: str,
    store: KeyedTable,
    settings: AlsSettings = AlsSettings(),
    k: int = 10,
    connect: ClientFactory | None = None,
) -> dict[str, float | int | None]:
    """Retrain from the ratings log and overwrite the recommendations of every user with ratings.

    Returns the holdout metrics. The evaluated model is published without refitting, and held-out
    ratings still count as seen. Raises before writing anything if the log doesn't exist.
    """
    split_df, model = train_with_holdout(ratings_log.read(), model_path, settings)
    metrics, _ = run_concurrently(
        ratings_log.spark,
        [
            lambda: holdout_metrics(split_df, model).first().asDict(),
            partial(
                publish_recommendations, model, split_df, store, k, connect=connect
            ),
        ],
    )
    logger.info("cleaned ratings: %(rating_count)s, held-out RMSE: %(rmse)s", metrics)
    return metrics


class _TuningTrial(NamedTuple):
    rank: int
    reg_param: float
    model: FactorModel
    train_rmse: float | None
    held_out: Row

    def figures(self) -> tuple:
        counts = self.held_out.rating_count, self.held_out.scored_count
        return self.rank, self.reg_param, *counts, self.train_rmse, self.held_out.rmse


def tune(
    ratings: DataFrame,
    model_path: str,
    ranks: Sequence[int] = RANKS,
    reg_params: Sequence[float] = REG_PARAMS,
    settings: AlsSettings = AlsSettings(),
    parallelism: int = 4,
) -> DataFrame:
    """Run a grid search over rank and regularisation on a single split, and save the best model.

    The best model has the lowest holdout RMSE, with ties broken by lowest rank, then lowest
    regularisation. If no held-out rating can be scored, no model is selected and the saved model
    is left unchanged.
    """
    spark = ratings.sparkSession
    split_df = split_ratings(materialize_cleaned_ratings(ratings), seed=settings.seed)
    train_df = filter_training_rows(split_df)

    def run_trial(rank: int, reg_param: float) -> _TuningTrial:
        fitted = train_als(train_df, replace(settings, rank=rank, reg_param=reg_param))
        model = save_model(fitted, scratch_folder(spark, "candidate"))
        train_eval = rmse(score_pairs(train_df, model))
        holdout_eval = holdout_metrics(split_df, model)
        return _TuningTrial(
            rank, reg_param, model, train_eval.first().rmse, holdout_eval.first()
        )

    grid = product(ranks, reg_params)
    trials = run_concurrently(
        spark, [partial(run_trial, *params) for params in grid], parallelism
    )
    best = min(
        (trial for trial in trials if trial.held_out.rmse is not None),
        key=lambda trial: (trial.held_out.rmse, trial.rank, trial.reg_param),
        default=None,
    )
    if best:
        save_model(best.model, model_path)
    return create_local_df(
        spark,
        [(*trial.figures(), trial is best) for trial in trials],
        "factor_rank int, reg_param double, rating_count bigint, scored_count bigint, "
        "train_rmse double, rmse double, is_best boolean",
    )
