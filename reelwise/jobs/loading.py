"""Batch jobs that load ratings into the topic, the rating log and the current ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.catalog import title_ids
from reelwise.operators.messages import encode_messages, submissions_to_ratings
from reelwise.operators.ratings import clean_ratings, drop_incomplete
from reelwise.sources.keyed_tables import KeyedTable
from reelwise.sources.logs import AppendTable, WriteId
from reelwise.sources.topics import Topic


def submit_ratings(submissions: DataFrame, movies: DataFrame, topic: Topic) -> None:
    """Publish a message for each submission that passes form validation and matches a movie."""
    topic.publish(
        encode_messages(submissions_to_ratings(submissions, title_ids(movies)))
    )


def replay_ratings(ratings: DataFrame, topic: Topic) -> None:
    """Publish a message for each complete rating to replay historical data to consumers."""
    topic.publish(encode_messages(ratings))


def backfill_log(ratings: DataFrame, log: AppendTable, name: str | None = None) -> None:
    """Append complete ratings to the log to make them available for training.

    Passing a ``name`` makes the backfill idempotent.
    """
    log.append(
        drop_incomplete(ratings), WriteId(f"backfill-{name}", 0) if name else None
    )


def merge_ratings(ratings: DataFrame, current_ratings: KeyedTable) -> DataFrame:
    """Upsert ratings into the current ratings table and return all its rows with an ``outcome``."""
    if current_ratings.upsert(clean_ratings(ratings)):
        return current_ratings.read_outcomes()
    return current_ratings.read().withColumn("outcome", F.lit("unchanged"))
