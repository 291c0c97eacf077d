"""Queries for ingesting ratings and preparing them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs import loading
from reelwise.jobs.training import materialize_cleaned_ratings
from reelwise.operators import catalog, messages, ratings
from reelwise.schemas import RATING_COLUMNS
from reelwise.scratch import scratch_folder
from reelwise.sources.keyed_tables import open_current_ratings
from reelwise.sources.logs import rating_log
from reelwise.sources.tables import read_table, read_tables
from reelwise.sources.topics import FolderTopic, Topic


def _read_published_ratings(topic: Topic) -> DataFrame:
    return messages.decode_messages(topic.read()).select(*RATING_COLUMNS, "payload")


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each submission against the entry form's constraints and return its status."""
    validated = messages.check_submissions(read_table(spark, folder, "submissions"))
    return validated.select("submission_id", "status")


def resolve_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each submission's title to a single movie ID, dropping unknown titles."""
    submissions, movies = read_tables(spark, folder, "submissions", "movies")
    resolved = catalog.resolve_titles(submissions, catalog.title_ids(movies))
    return resolved.select("submission_id", "user_id", "movie_id", "rating")


def submit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid submissions to a new topic and return the decoded messages."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    loading.submit_ratings(*read_tables(spark, folder, "submissions", "movies"), topic)
    return _read_published_ratings(topic)


def replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rating history to a new topic and return the decoded messages."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    loading.replay_ratings(read_table(spark, folder, "ratings"), topic)
    return _read_published_ratings(topic)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's validation status and, if valid, its decoded fields."""
    decoded = messages.decode_messages(read_table(spark, folder, "rating_messages"))
    return decoded.select("message_id", "status", *RATING_COLUMNS)


def backfill_rating_log(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the rating log with historical ratings and return its rows."""
    log = rating_log(spark, scratch_folder(spark, "log"))
    log.append(read_table(spark, folder, "rating_log"))
    loading.backfill_log(read_table(spark, folder, "ratings"), log, name="history")
    return log.read()


def upsert_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Seed current ratings from the history, upsert the log, and return each row's outcome."""
    current_ratings = open_current_ratings(spark, scratch_folder(spark, "current"))
    current_ratings.replace(ratings.clean_ratings(read_table(spark, folder, "ratings")))
    return loading.merge_ratings(
        read_table(spark, folder, "rating_log"), current_ratings
    )


def audit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete, superseded, off-scale and unknown-movie rows in the history and log."""
    movies = read_table(spark, folder, "movies")
    history_audit, log_audit = (
        ratings.audit_ratings(read_table(spark, folder, table_name), movies).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("ratings", "rating_log")
    )
    return history_audit.unionByName(log_audit)


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the log, keeping the latest usable rating per user and movie."""
    return ratings.clean_ratings(read_table(spark, folder, "rating_log"))


def top_movies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's ten highest-rated movies."""
    return ratings.top_k_per_user(clean_ratings(spark, folder), "rating", name="place")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned log labeled with a reproducible 80/20 train/test split."""
    return ratings.split_ratings(
        materialize_cleaned_ratings(read_table(spark, folder, "rating_log"))
    )
