"""Streaming metrics over the rating topic.

Each monitor is a streaming aggregation that is upserted into a keyed table. None uses a watermark,
because late messages must be counted. The state is one row of counters per hour, rating value,
movie or user, partially aggregated before the shuffle and distributed over the state partitions.
A monitor can also write a precomputed summary with every batch, such as a top-N list, so that
serving a page reads only a few rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise import files
from reelwise.functions.numbers import SECONDS_PER_HOUR, period_start
from reelwise.operators.catalog import filter_genre
from reelwise.operators.frames import cached
from reelwise.operators.messages import VALID, decode_messages, extract_valid_ratings
from reelwise.operators.reports import aggregate_ratings_by_movie, top_rated
from reelwise.scratch import materialize
from reelwise.session import build_stateful_session
from reelwise.sources.keyed_tables import KeyedTable
from reelwise.sources.logs import WriteId
from reelwise.sources.topics import Topic
from reelwise.sources.versions import (
    latest_version_path,
    list_versions,
    stage_new_version,
)
from reelwise.streaming.sinks import for_each_batch

# Computes a summary from a table, the rows about to be upserted, and the previous summary.
SummaryFunction = Callable[[KeyedTable, DataFrame, DataFrame | None], DataFrame]

_SUMMARY = "summary"


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation over messages, with the schema and keys of its output table.

    Every state partition writes files in every batch, so low-cardinality aggregations should use
    few state partitions.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    schema: str
    keys: tuple[str, ...]
    state_partitions: int | None = None
    summarize: SummaryFunction | None = None

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        """Return the output table at ``path``. It is safe to read while the monitor runs."""
        return KeyedTable(spark, path, self.schema, self.keys)

    def start(
        self, topic: Topic, path: str, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that keeps the table at ``path`` and its summary up to date.

        Each batch upserts only the groups that changed. The values are totals rather than deltas,
        so replaying a batch is idempotent.
        """
        session = build_stateful_session(topic.spark, self.state_partitions)
        table = self.table(session, path).create()
        summary_path = posixpath.join(path, _SUMMARY)
        if self.summarize and not list_versions(session, summary_path):
            with stage_new_version(session, summary_path) as staging_dir:
                self.summarize(table, table.read().limit(0), None).write.parquet(
                    staging_dir
                )

        def upsert_batch(changed: DataFrame, write_id: WriteId) -> None:
            table.upsert(changed)

        def summarize_and_upsert(changed: DataFrame, write_id: WriteId) -> None:
            batch_marker = f"_batch-{write_id.writer}-{write_id.sequence}"
            with cached(changed):
                # The summary needs the pre-upsert table, so write it first and skip it on replay.
                if batch_marker not in files.list_names(
                    session, latest_version_path(session, summary_path)
                ):
                    summary = self.summarize(
                        table, changed, read_summary(session, path)
                    )
                    with stage_new_version(session, summary_path) as staging_dir:
                        summary.write.parquet(staging_dir)
                        files.make_folder(
                            session, posixpath.join(staging_dir, batch_marker)
                        )
                upsert_batch(changed, write_id)

        metrics = self.aggregate(replace(topic, spark=session).subscribe())
        batch_handler = summarize_and_upsert if self.summarize else upsert_batch
        return for_each_batch(metrics, batch_handler, checkpoint, interval, "update")


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest summary of the monitor at ``path``. Safe to call while the monitor runs."""
    return spark.read.parquet(
        latest_version_path(spark, posixpath.join(path, _SUMMARY))
    )


def hourly_health(messages: DataFrame, late_after: int = SECONDS_PER_HOUR) -> DataFrame:
    """Count valid, rejected, and valid but late messages per arrival hour."""
    arrival_seconds = F.unix_seconds("arrived_at")
    is_valid = F.col("status") == VALID
    return (
        decode_messages(messages)
        .groupBy(period_start(arrival_seconds, SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count_if(is_valid).alias("valid_count"),
            F.count_if(~is_valid).alias("rejected_count"),
            F.count_if(F.col("rated_at") < arrival_seconds - late_after).alias(
                "late_count"
            ),
        )
    )


def rating_values(messages: DataFrame) -> DataFrame:
    """Count valid ratings by rating value."""
    return (
        extract_valid_ratings(messages)
        .groupBy("rating")
        .agg(F.count("*").alias("rating_count"))
    )


def rated_movies(messages: DataFrame) -> DataFrame:
    """Aggregate ratings by movie, so that reports can rank titles for any genre and catalog."""
    return aggregate_ratings_by_movie(extract_valid_ratings(messages))


def activity(messages: DataFrame) -> DataFrame:
    """Compute the rating count, sum, minimum and maximum per user and per movie.

    Streaming queries do not support exact distinct counts, so this keeps one row per id for
    :func:`overview` to count.
    """
    entity_keys = F.stack(
        F.lit(2), F.lit("user"), F.col("user_id"), F.lit("movie"), F.col("movie_id")
    )
    return (
        extract_valid_ratings(messages)
        .select(entity_keys.alias("side", "entity_id"), "rating")
        .groupBy("side", "entity_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def overview(
    table: KeyedTable, changed: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Compute exact overall totals and rating statistics from the output of :func:`activity`.

    The previous summary is updated incrementally by adding the changed rows and subtracting the
    rows they replace, so only the ids in the batch are read.
    """

    def signed_contributions(df: DataFrame, sign: int) -> DataFrame:
        movie_sign = F.when(F.col("side") == "movie", sign).otherwise(0)
        return df.select(
            (movie_sign * F.col("rating_count")).alias("total_ratings"),
            (sign - movie_sign).alias("total_users"),
            movie_sign.alias("rated_movies"),
            "min_rating",
            "max_rating",
            (movie_sign * F.col("rating_sum")).alias("rating_sum"),
        )

    if earlier is None:
        contributions = signed_contributions(table.read(), 1)
    else:
        delta = signed_contributions(changed, 1).union(
            signed_contributions(table.read(only=changed), -1)
        )
        contributions = earlier.drop("mean_rating").unionByName(delta)
    count_columns = "total_ratings", "total_users", "rated_movies"
    return contributions.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns],
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
        F.try_divide(F.sum("rating_sum"), F.sum("total_ratings")).alias("mean_rating"),
        F.sum("rating_sum").alias("rating_sum"),
    )


INGEST_HEALTH = Monitor(
    hourly_health,
    "hour_start bigint, valid_count bigint, rejected_count bigint, late_count bigint",
    keys=("hour_start",),
    state_partitions=4,
)
RATING_VALUES = Monitor(
    rating_values,
    "rating double, rating_count bigint",
    keys=("rating",),
    state_partitions=4,
)
RATED_MOVIES = Monitor(
    rated_movies,
    "movie_id bigint, rating_count bigint, finite_count bigint, rating_sum double",
    keys=("movie_id",),
)
ACTIVITY = Monitor(
    activity,
    "side string, entity_id bigint, rating_count bigint, rating_sum double, "
    "min_rating double, max_rating double",
    keys=("side", "entity_id"),
    summarize=overview,
)


def build_top_rated_monitor(
    movies: DataFrame, genre: str = "Action", n: int = 10
) -> Monitor:
    """Build a monitor whose summary lists the genre's top-rated titles.

    The catalog is read once, at call time. A top title can drop below any other, so each batch
    re-ranks all movies.
    """
    genre_movies = materialize(filter_genre(movies, genre), "titles")

    def rank_movies(
        table: KeyedTable, changed: DataFrame, _: DataFrame | None
    ) -> DataFrame:
        movie_stats = (
            table.read().join(changed, "movie_id", "left_anti").unionByName(changed)
        )
        return top_rated(movie_stats, genre_movies, genre, n=n)

    return replace(RATED_MOVIES, summarize=rank_movies)
