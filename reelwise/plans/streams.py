"""Queries that run each streaming job until all available messages are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs.publishing import publish_recommendations
from reelwise.operators import lists
from reelwise.plans.recommendations import copy_recommendation_store
from reelwise.scratch import scratch_folder
from reelwise.sources.key_value import read_recorded_writes, recording_connector
from reelwise.sources.keyed_tables import (
    open_current_ratings,
    open_recommendation_store,
)
from reelwise.sources.logs import AppendTable, quarantine, rating_log
from reelwise.sources.models import read_factor_tables
from reelwise.sources.tables import read_table, stream_table, table_path
from reelwise.sources.topics import FolderTopic, Topic
from reelwise.streaming import ingest, monitors
from reelwise.streaming.lists import drop_rated_from_lists, refresh_lists
from reelwise.streaming.model_error import daily_model_error, track_model_error


def _open_ratings_topic(spark: SparkSession, folder: str) -> Topic:
    return FolderTopic(spark, table_path(folder, "rating_messages"))


def _run_ingestion(
    spark: SparkSession, topic: Topic
) -> tuple[AppendTable, AppendTable]:
    """Ingest the topic into a new rating log and quarantine table, and return both."""
    work_dir = scratch_folder(spark, "ingest")
    log = rating_log(spark, f"{work_dir}/log")
    quarantine_table = quarantine(spark, f"{work_dir}/quarantine")
    ingest.ingest_ratings(
        topic, log, quarantine_table, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return log, quarantine_table


def _run_monitor(
    spark: SparkSession, folder: str, monitor: monitors.Monitor
) -> DataFrame:
    """Run a monitor over all messages and return its summary if defined, otherwise its table."""
    work_dir = scratch_folder(spark, "monitor")
    monitor.start(
        _open_ratings_topic(spark, folder),
        f"{work_dir}/table",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    if monitor.summarize:
        return monitors.read_summary(spark, f"{work_dir}/table")
    return monitor.table(spark, f"{work_dir}/table").read()


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ratings topic and return the resulting rating log."""
    log, _ = _run_ingestion(spark, _open_ratings_topic(spark, folder))
    return log.read()


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ratings topic and return the quarantined payloads with their rejection reasons."""
    _, quarantine_table = _run_ingestion(spark, _open_ratings_topic(spark, folder))
    return quarantine_table.read().select("reason", "payload")


def stream_submissions_to_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream submissions to a topic, ingest it, and return the resulting rating log."""
    work_dir = scratch_folder(spark, "submissions")
    topic = FolderTopic(spark, f"{work_dir}/topic").create()
    submissions = stream_table(spark, folder, "submissions")
    movies = read_table(spark, folder, "movies")
    ingest.forward_submissions(
        submissions, movies, topic, f"{work_dir}/checkpoint"
    ).awaitTermination()
    log, _ = _run_ingestion(spark, topic)
    return log.read()


def stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rating per user and movie from the ratings topic."""
    work_dir = scratch_folder(spark, "current")
    current_ratings = open_current_ratings(spark, f"{work_dir}/table")
    query = ingest.track_current_ratings(
        _open_ratings_topic(spark, folder), current_ratings, f"{work_dir}/checkpoint"
    )
    query.awaitTermination()
    return current_ratings.read()


def stream_ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, rejected and late messages per arrival hour."""
    return _run_monitor(spark, folder, monitors.INGEST_HEALTH)


def stream_ratings_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each rating value in the stream."""
    return _run_monitor(spark, folder, monitors.RATING_VALUES)


def stream_overview_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals and summary statistics for incoming ratings."""
    return _run_monitor(spark, folder, monitors.ACTIVITY).drop("rating_sum")


def stream_top_rated_action(
    spark: SparkSession, folder: str, genre: str = "Action", n: int = 10
) -> DataFrame:
    """Return the `n` highest-rated titles in `genre` based on incoming ratings."""
    monitor = monitors.build_top_rated_monitor(
        read_table(spark, folder, "movies"), genre, n
    )
    return _run_monitor(spark, folder, monitor)


def stream_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's daily prediction error on incoming ratings."""
    work_dir = scratch_folder(spark, "error")
    topic = _open_ratings_topic(spark, folder)
    model = read_factor_tables(spark, folder)
    track_model_error(
        topic, model, f"{work_dir}/table", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return daily_model_error(spark, f"{work_dir}/table")


def stream_drop_rated_from_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Remove newly rated movies from a copy of the store and return the remaining entries."""
    store = copy_recommendation_store(spark, folder)
    query = drop_rated_from_lists(
        _open_ratings_topic(spark, folder), store, scratch_folder(spark, "checkpoint")
    )
    query.awaitTermination()
    return lists.explode_lists(store.read())


def stream_refresh_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute recommendations with the stored model for users with incoming ratings."""
    work_dir = scratch_folder(spark, "refresh")
    store = open_recommendation_store(spark, f"{work_dir}/store")
    model = read_factor_tables(spark, folder)
    log = read_table(spark, folder, "rating_log")
    refresh_lists(
        _open_ratings_topic(spark, folder), model, log, store, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return lists.explode_user_entries(store.read())


def sync_lists_to_client(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest list written to the client per key and phase (publish, then stream)."""
    store = copy_recommendation_store(spark, folder)
    model = read_factor_tables(spark, folder)
    log = read_table(spark, folder, "rating_log")
    output_dirs = {
        phase: scratch_folder(spark, phase) for phase in ("publish", "stream")
    }
    publish_connector, stream_connector = map(recording_connector, output_dirs.values())
    publish_recommendations(model, log, store, connect=publish_connector)
    topic = _open_ratings_topic(spark, folder)
    checkpoint = scratch_folder(spark, "checkpoint")
    drop_rated_from_lists(
        topic, store, checkpoint, connect=stream_connector
    ).awaitTermination()

    publish_writes, stream_writes = (
        read_recorded_writes(spark, output_dir).withColumn("phase", F.lit(phase))
        for phase, output_dir in output_dirs.items()
    )
    latest_payload = F.max_by("payload", "received_at").alias("payload")
    latest_writes = (
        publish_writes.union(stream_writes)
        .groupBy("phase", "store_key")
        .agg(latest_payload)
    )
    return lists.with_list_digest(latest_writes).drop("payload")
