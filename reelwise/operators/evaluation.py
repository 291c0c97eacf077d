"""Recommendation evaluation: backtests against later ratings and page view conversion metrics."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import SECONDS_PER_DAY, period_start
from reelwise.functions.payloads import key_owner, list_entries
from reelwise.operators.factors import FactorModel
from reelwise.operators.frames import all_not_null
from reelwise.operators.joins import lookup_join, should_use_shuffle_hash_join
from reelwise.operators.messages import VALID, decode_messages
from reelwise.operators.ratings import (
    select_distinct_ids,
    drop_incomplete,
    exclude_seen,
)
from reelwise.operators.recommend import Recommender, explode_recommendations
from reelwise.schemas import RATING_KEY_COLUMNS
from reelwise.scratch import materialize


def backtest(
    model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    k: int = 10,
    like_threshold: float = 4.0,
) -> DataFrame:
    """Evaluate top-k recommendations from ``train`` against the movies liked later in ``test``.

    Returns one row for the ``model`` and one for a baseline of the most ``popular`` unseen movies.
    Both cover users who have a vector and later liked a movie that could have been recommended.
    """
    positives = (
        drop_incomplete(test)
        .filter(F.col("rating") >= like_threshold)
        .select(*RATING_KEY_COLUMNS)
    )
    positives = materialize(positives.distinct(), "enjoyed")
    # Spark can split a join skewed by user only if the other side is read directly from a table.
    target_users = materialize(select_distinct_ids(positives, "user_id"), "fans")
    history = materialize(_pooled_history(train, target_users), "history")
    seen = history.filter(all_not_null("user_id")).select(*RATING_KEY_COLUMNS)
    popularity = history.groupBy("movie_id").agg(
        F.sum("raters").cast("double").alias("raters")
    )
    candidates = materialize(model.movies.join(popularity, "movie_id"), "candidates")
    candidate_positives = lookup_join(
        positives, candidates.select("movie_id"), "movie_id", "left_semi"
    )
    ground_truth = materialize(exclude_seen(candidate_positives, seen), "liked")
    liked_counts = ground_truth.groupBy("user_id").agg(
        F.count("*").alias("liked_count")
    )
    eval_users = materialize(model.users.join(liked_counts, "user_id"), "judges")

    # Express the popularity baseline as a rank-1 model in which all users have the same vector.
    baseline = FactorModel(
        eval_users.withColumn("features", F.array(F.lit(1.0))),
        candidates.withColumn("features", F.array("raters")),
    )

    def evaluate(method: str, ranker: FactorModel) -> DataFrame:
        recommendations = Recommender(ranker).lists(
            seen, k, users=eval_users.select("user_id")
        )
        metrics = ranking_metrics(
            explode_recommendations(recommendations), ground_truth, eval_users, k
        )
        return metrics.select(F.lit(method).alias("method"), "*")

    return evaluate("model", FactorModel(eval_users, candidates)).union(
        evaluate("popular", baseline)
    )


def _pooled_history(ratings: DataFrame, target_users: DataFrame) -> DataFrame:
    """Count distinct ``raters`` per user and movie, grouping non-target users under a null ID.

    Only target users get recommendations. The rest only affect popularity, so a row per movie is enough.
    """
    target_users = target_users.withColumn("fan_id", F.col("user_id"))
    return (
        drop_incomplete(ratings)
        .select(*RATING_KEY_COLUMNS)
        .distinct()
        .join(
            (
                target_users.hint("shuffle_hash")
                if should_use_shuffle_hash_join(target_users)
                else target_users
            ),
            "user_id",
            "left",
        )
        .groupBy(F.col("fan_id").alias("user_id"), "movie_id")
        .agg(F.count("*").alias("raters"))
    )


def ranking_metrics(
    entries: DataFrame, ground_truth: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Compute mean precision, recall and NDCG at ``k`` from liked pairs and ``liked_count``."""
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("liked_count", F.lit(k)).cast("int")
    )
    gains = {
        "precision": F.lit(1 / k),
        "recall": 1 / F.col("liked_count"),
        "ndcg": 1 / F.log2(F.col("rec_rank") + 1) / ideal_dcg,
    }
    hit = F.zeroifnull("hit")
    user_count = F.count_if(F.col("rec_rank") == 1)
    return (
        entries.join(users.select("user_id", "liked_count"), "user_id")
        .join(
            ground_truth.withColumn("hit", F.lit(1)), list(RATING_KEY_COLUMNS), "left"
        )
        .agg(
            user_count.alias("user_count"),
            F.count_distinct("movie_id").alias("movie_count"),
            F.count("hit").alias("hit_count"),
            *[
                F.try_divide(F.sum(hit * gain), user_count).alias(f"{name}_at_{k}")
                for name, gain in gains.items()
            ],
        )
    )


def conversion_metrics(
    requests: DataFrame, records: DataFrame, messages: DataFrame
) -> DataFrame:
    """Aggregate daily page views, views that served recommendations, and attributed ratings.

    A rating is attributed to the user's latest request before it arrived, and counts as ``listed``
    if the movie is in their stored recommendations. Only the request's day matters, so requests are
    reduced to the first per user and day, which avoids a window even for the most active users.
    """
    user_days = (
        requests.withColumn(
            "day_start", period_start(F.unix_seconds("requested_at"), SECONDS_PER_DAY)
        )
        .groupBy("user_id", "day_start")
        .agg(F.count("*").alias("views"), F.min("requested_at").alias("since"))
    )
    recommended_ids = list_entries(F.col("payload"))["movieId"].alias("listed")
    recommendations = records.select(
        key_owner(F.col("store_key")).alias("user_id"), recommended_ids
    )
    visitors = materialize(
        user_days.groupBy("user_id")
        .agg(F.collect_list(F.struct("day_start", "since", "views")).alias("days"))
        .join(recommendations, "user_id", "left"),
        "visitors",
    )
    valid_messages = decode_messages(messages).filter(F.col("status") == VALID)
    ratings = materialize(
        valid_messages.select(*RATING_KEY_COLUMNS, "rating", "arrived_at"), "ratings"
    )
    prior_visits = F.filter("days", lambda day: day["since"] <= F.col("arrived_at"))
    is_recommended = F.array_contains("listed", F.col("movie_id")).eqNullSafe(True)
    attributed_ratings = lookup_join(ratings, visitors, "user_id").select(
        F.array_max(prior_visits["day_start"]).alias("day_start"),
        F.when(is_recommended, F.col("rating")).alias("listed_rating"),
        F.when(~is_recommended, F.col("rating")).alias("other_rating"),
    )
    return (
        visitors.select(F.inline("days"), (F.size("listed") > 0).alias("served"))
        .unionByName(
            attributed_ratings.filter(all_not_null("day_start")),
            allowMissingColumns=True,
        )
        .groupBy("day_start")
        .agg(
            F.sum("views").alias("request_count"),
            F.zeroifnull(F.sum(F.when(F.col("served"), F.col("views")))).alias(
                "served_count"
            ),
            *[
                F.count(f"{kind}_rating").alias(f"{kind}_count")
                for kind in ("listed", "other")
            ],
            *[
                F.avg(f"{kind}_rating").alias(f"{kind}_avg")
                for kind in ("listed", "other")
            ],
        )
    )
