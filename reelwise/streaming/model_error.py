"""Track a model's error on incoming ratings. Upward drift indicates that it needs retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.functions.numbers import SECONDS_PER_DAY, period_start
from reelwise.operators.factors import (
    FactorModel,
    aggregate_errors,
    score_pairs,
    with_rmse,
)
from reelwise.operators.frames import cached
from reelwise.operators.messages import extract_valid_ratings
from reelwise.sources.buckets import create_bucketed_copy
from reelwise.sources.keyed_tables import KeyedTable
from reelwise.sources.logs import WriteId
from reelwise.sources.topics import Topic
from reelwise.streaming.sinks import for_each_batch

_METRIC_COLUMNS = ("rating_count", "scored_count", "squared_error")


def _open_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "writer string, batch bigint, day_start bigint, "
        "rating_count bigint, scored_count bigint, squared_error double"
    )
    return KeyedTable(spark, path, schema, keys=("writer", "batch", "day_start"))


def track_model_error(
    topic: Topic,
    model: FactorModel,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score every incoming rating and write error metrics to ``path``, grouped by event date.

    Scoring runs per micro-batch because a streaming join could not split skewed user or movie keys.
    Metrics are keyed by batch id, so replaying a batch is idempotent. The factors are bucketed by
    id at startup, and each batch reads only the buckets for its ids.
    """
    table = _open_metrics_table(model.users.sparkSession, path).create()
    bucketed_factors = [
        create_bucketed_copy(factors, key) for _, key, factors in model.sides()
    ]

    def upsert_batch_metrics(batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(extract_valid_ratings(batch_df)) as ratings:
            batch_model = FactorModel(
                *(factors.around(ratings) for factors in bucketed_factors)
            )
            scored = score_pairs(ratings, batch_model, keep_unscored=True)
            daily_metrics = aggregate_errors(
                scored,
                period_start(F.col("rated_at"), SECONDS_PER_DAY).alias("day_start"),
            )
            batch_columns = {
                "writer": F.lit(write_id.writer),
                "batch": F.lit(write_id.sequence),
            }
            table.upsert(daily_metrics.withColumns(batch_columns))

    return for_each_batch(topic.subscribe(), upsert_batch_metrics, checkpoint, interval)


def daily_model_error(spark: SparkSession, path: str) -> DataFrame:
    """Return the rating count, scored count and RMSE per UTC day from the metrics at ``path``."""
    metrics = _open_metrics_table(spark, path).read()
    return with_rmse(
        metrics.groupBy("day_start").agg(*[F.sum(c).alias(c) for c in _METRIC_COLUMNS])
    )
