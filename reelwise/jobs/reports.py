"""Batch job that builds nine JSON reports from the movie catalog and ratings text files."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import reports
from reelwise.operators.reports import RatingAggregates
from reelwise.scratch import materialize
from reelwise.session import run_concurrently
from reelwise.sources.report_files import write_report
from reelwise.sources.text_files import read_movies, read_ratings


def _report_builders(
    movies: DataFrame, aggregates: RatingAggregates
) -> dict[str, Callable[[], DataFrame]]:
    """Map report names to builders. Downstream consumers rely on the file and column names."""
    users, movie_stats, rating_counts = aggregates
    return {
        "1_total_movies": lambda: reports.total_movies(movies),
        "2_total_users": lambda: reports.total_users(users),
        "3_total_ratings": lambda: reports.total_ratings(
            rating_counts, weight="rating_count"
        ),
        "4_genre_popularity": lambda: (
            reports.top_genres(movies).drop("place").toDF("genre", "count")
        ),
        "5_ratings_distribution": lambda: rating_counts.orderBy("rating").toDF(
            "rating", "count"
        ),
        "6_movies_per_year_top10": lambda: (
            reports.top_years(movies).drop("place").toDF("year", "movie_count")
        ),
        "7_top_rated_action_movies": lambda: reports.top_rated(
            movie_stats, movies
        ).drop("place"),
        "8_avg_rating_by_year": lambda: (
            reports.avg_rating_by_year(movie_stats, movies).withColumnRenamed(
                "release_year", "year"
            )
        ),
        "9_rating_statistics": lambda: reports.rating_statistics(rating_counts),
    }


def run_reports(movies: DataFrame, ratings: DataFrame, output_dir: str) -> list[str]:
    """Write the nine reports to ``output_dir``, overwriting existing ones, and return their paths.

    Each input is read only once to avoid reparsing the text files.
    """
    spark = movies.sparkSession
    inputs = run_concurrently(
        spark,
        [partial(materialize, movies, "movies"), partial(reports.roll_up, ratings)],
    )

    def build_and_write(name: str, builder: Callable[[], DataFrame]) -> str:
        path = posixpath.join(output_dir, f"{name}.json")
        write_report(builder(), path)
        return path

    write_tasks = [
        partial(build_and_write, *report)
        for report in _report_builders(*inputs).items()
    ]
    return run_concurrently(spark, write_tasks, at_once=len(write_tasks))


def run_reports_from_files(
    spark: SparkSession, movies_path: str, ratings_path: str, output_dir: str
) -> list[str]:
    """Run the reports on two ``::``-delimited inputs, each a file or a directory of files."""
    return run_reports(
        read_movies(spark, movies_path), read_ratings(spark, ratings_path), output_dir
    )
