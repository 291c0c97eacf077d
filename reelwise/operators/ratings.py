"""Audit, clean, deduplicate and split ratings for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import is_finite, on_scale
from reelwise.operators.frames import all_not_null
from reelwise.operators.ranking import top_per_group
from reelwise.schemas import RATING_KEY_COLUMNS

TRAIN = "train"
TEST = "test"

_SPLIT_BUCKETS = 1_000_000


def is_complete() -> Column:
    """Return a predicate for rows with a non-null user, movie and timestamp and a finite rating."""
    return all_not_null(*RATING_KEY_COLUMNS, "rated_at") & is_finite(F.col("rating"))


def drop_incomplete(ratings: DataFrame) -> DataFrame:
    """Drop rows that fail :func:`is_complete`."""
    return ratings.filter(is_complete())


def dedupe_ratings(ratings: DataFrame, keep: str = "latest") -> DataFrame:
    """Deduplicate ratings to one row per user and movie.

    ``latest`` keeps the most recent ``rated_at``, breaking ties by the highest rating and then by
    the greatest remaining column values, so the result doesn't depend on row order. ``any`` keeps
    an arbitrary row.
    """
    if keep == "any":
        return ratings.dropDuplicates(list(RATING_KEY_COLUMNS))
    if keep != "latest":
        raise ValueError(f"keep must be 'latest' or 'any', not {keep!r}")
    order_columns = ("rated_at", "rating")
    other_columns = [
        name
        for name in ratings.columns
        if name not in RATING_KEY_COLUMNS + order_columns
    ]
    latest = ratings.groupBy(*RATING_KEY_COLUMNS).agg(
        F.max(F.struct(*order_columns, *other_columns)).alias("winner")
    )
    return latest.select(*RATING_KEY_COLUMNS, "winner.*").select(ratings.columns)


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest complete rating for each user and movie.

    Incomplete rows are dropped before deduplication so they cannot supersede a valid rating.
    """
    return dedupe_ratings(drop_incomplete(ratings))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the non-null user-movie pairs with a finite rating, including duplicates."""
    return ratings.filter(
        all_not_null(*RATING_KEY_COLUMNS) & is_finite(F.col("rating"))
    ).select(*RATING_KEY_COLUMNS)


def select_distinct_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return the distinct non-null values of ``id_col`` (``user_id`` or ``movie_id``)."""
    return df.select(id_col).filter(all_not_null(id_col)).distinct()


def exclude_seen(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop rows whose user-movie pair appears in ``seen``."""
    return df.join(
        seen.select(*RATING_KEY_COLUMNS).distinct(),
        list(RATING_KEY_COLUMNS),
        "left_anti",
    ).select(df.columns)


def top_k_per_user(
    df: DataFrame, score_col: str = "score", k: int = 10, name: str = "rec_rank"
) -> DataFrame:
    """Return each user's ``k`` highest-scoring rows, ranked from 1 with ties broken by movie id."""
    ranked = top_per_group(df, "user_id", [F.desc(score_col), "movie_id"], k, name)
    return ranked.select("user_id", name, "movie_id", score_col)


def split_ratings(
    cleaned_ratings: DataFrame,
    test_fraction: float = 0.2,
    min_rows: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Add ``split_name``: ``test`` with probability ``test_fraction``, otherwise ``train``.

    Assignment hashes the user-movie pair, so it is stable across retries, repartitioning and
    appended data. Inputs with fewer than ``min_rows`` rows are too small for a holdout set and are
    assigned entirely to ``train``.
    """
    if cleaned_ratings.limit(min_rows).count() < min_rows:
        test_fraction = 0.0
    bucket = F.pmod(F.xxhash64(F.lit(seed), *RATING_KEY_COLUMNS), F.lit(_SPLIT_BUCKETS))
    is_test = bucket < test_fraction * _SPLIT_BUCKETS
    return cleaned_ratings.withColumn(
        "split_name", F.when(is_test, TEST).otherwise(TRAIN)
    )


def filter_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`split_ratings` assigned to the training set."""
    return split_df.filter(F.col("split_name") == TRAIN)


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a one-row data quality summary of what cleaning drops and the anomalies it ignores.

    Incomplete, superseded and clean rows add up to the total. Out-of-range ratings and ratings of
    unknown movies are counted among the complete rows.
    """
    pair_counts = ratings.groupBy(*RATING_KEY_COLUMNS).agg(
        F.count("*").alias("total"),
        F.count_if(is_complete()).alias("complete"),
        F.count_if(is_complete() & ~on_scale(F.col("rating"))).alias("off_scale"),
    )
    movie_counts = pair_counts.groupBy("movie_id").agg(
        *[F.sum(name).alias(name) for name in ("total", "complete", "off_scale")],
        F.count_if(F.col("complete") > 0).alias("clean"),
    )
    known_movies = select_distinct_ids(movies, "movie_id").withColumn(
        "known", F.lit(True)
    )
    total = F.col("total")
    complete = F.col("complete")
    clean = F.col("clean")
    counts = {
        "total_rows": total,
        "incomplete_rows": total - complete,
        "superseded_rows": complete - clean,
        "clean_rows": clean,
        "off_scale_rows": F.col("off_scale"),
        "unknown_movie_rows": F.when(F.col("known").isNull(), complete),
    }
    return movie_counts.join(known_movies, "movie_id", "left").agg(
        *[F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()]
    )


def summarize_user_activity(ratings_log: DataFrame) -> DataFrame:
    """Return each user's log row count, distinct movie count and latest rating timestamp."""
    return ratings_log.groupBy("user_id").agg(
        F.count("*").alias("log_rows"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.max("rated_at").alias("last_rated_at"),
    )
