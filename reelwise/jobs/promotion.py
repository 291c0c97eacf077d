"""Train a candidate model and promote it only if it beats the saved model on recent ratings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import root_mean_square
from reelwise.operators.factors import FactorModel, score_pairs
from reelwise.operators.frames import create_local_df
from reelwise.operators.quantiles import compute_column_stats, order_statistics
from reelwise.operators.ratings import clean_ratings
from reelwise.operators.training import AlsSettings, train_als
from reelwise.scratch import materialize, scratch_folder, scratch_scope
from reelwise.sources.models import load_model, save_model

_OUTCOME_SCHEMA = (
    "rating_count bigint, test_count bigint, compared_count bigint, new_rmse double, "
    "stored_rmse double, baseline_rmse double, live_rmse double, promoted boolean"
)


def is_recent(cleaned: DataFrame, percentile: int = 80, min_rows: int = 10) -> Column:
    """Return whether ``rated_at`` is above the percentile; always false below ``min_rows`` rows."""
    column_stats = compute_column_stats(cleaned, ["rated_at"])
    count = column_stats["rated_at"].count
    if count < min_rows:
        return F.lit(False)
    cutoff_key = "rated_at", math.ceil(count * percentile / 100) - 1
    return (
        F.col("rated_at")
        > order_statistics(cleaned, column_stats, [cutoff_key])[cutoff_key]
    )


def retrain_and_promote(
    ratings: DataFrame, model_path: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train a candidate on older ratings and promote it if its RMSE beats the saved model's.

    The models are evaluated on the recent holdout ratings that both can score. The one-row result
    also reports RMSE on those ratings for a training-mean baseline and for the model left live.
    """
    spark = ratings.sparkSession
    current_model = load_model(spark, model_path)

    def add_predictions(
        df: DataFrame, model: FactorModel, output_col: str
    ) -> DataFrame:
        return score_pairs(df, model, source=holdout).withColumnRenamed(
            "prediction", output_col
        )

    def compute_metrics(df: DataFrame, *predictions: Column) -> tuple:
        rmse_exprs = [
            root_mean_square(F.col("rating") - prediction) for prediction in predictions
        ]
        return df.agg(F.count("*"), *rmse_exprs).first()

    with scratch_scope(spark):
        cleaned = materialize(clean_ratings(ratings), "cleaned")
        is_holdout = is_recent(cleaned)
        holdout = cleaned.filter(is_holdout)
        *counts, train_mean = cleaned.agg(
            F.count("*"),
            F.count_if(is_holdout),
            F.avg(F.when(~is_holdout, F.col("rating"))),
        ).first()
        trained_model = train_als(cleaned.filter(~is_holdout), settings)
        candidate = save_model(trained_model, scratch_folder(spark, "candidate"))
        scored = materialize(
            add_predictions(
                add_predictions(holdout, candidate, "new"), current_model, "old"
            ),
            "scored",
        )
        compared_count, new_rmse, old_rmse, baseline_rmse = compute_metrics(
            scored, F.col("new"), F.col("old"), F.lit(train_mean)
        )
        promoted = compared_count > 0 and new_rmse < old_rmse
        if promoted:
            save_model(candidate, model_path)
        _, live_rmse = compute_metrics(
            add_predictions(scored, load_model(spark, model_path), "live"),
            F.col("live"),
        )
    return create_local_df(
        spark,
        [
            (
                *counts,
                compared_count,
                new_rmse,
                old_rmse,
                baseline_rmse,
                live_rmse,
                promoted,
            )
        ],
        _OUTCOME_SCHEMA,
    )
