"""Aggregate and top-N reports over the movie catalog and rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.titles import year_from_pattern
from reelwise.operators import reports
from reelwise.scratch import materialize
from reelwise.sources.tables import read_table, read_tables


def _load_aggregates_and_movies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    ratings, movies = read_tables(spark, folder, "ratings", "movies")
    return reports.aggregate_ratings_by_movie(ratings), movies


def overview_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count movies, distinct users and ratings."""
    return reports.overview_totals(*read_tables(spark, folder, "movies", "ratings"))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count movies per genre."""
    return reports.genre_counts(read_table(spark, folder, "movies"))


def top_genres(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """Return the top `n` genres by movie count."""
    return reports.top_genres(read_table(spark, folder, "movies"), n)


def top_release_years(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the top `n` release years by movie count, using the title's year suffix."""
    return reports.top_years(read_table(spark, folder, "movies"), n)


def movies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank release years by movie count, using the title's first parenthesized year."""
    return reports.movies_per_year(read_table(spark, folder, "movies"))


def ratings_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return reports.rating_counts(read_table(spark, folder, "ratings")).orderBy("rating")


def rating_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the min, max, mean, median and count of all ratings."""
    counts = reports.rating_counts(read_table(spark, folder, "ratings"))
    return reports.rating_statistics(materialize(counts, "counts"))


def title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating and rating count for titles with at least ten ratings."""
    return reports.filter_by_min_ratings(
        reports.title_ratings(*_load_aggregates_and_movies(spark, folder))
    )


def top_rated_action(
    spark: SparkSession, folder: str, genre: str = "Action", n: int = 10
) -> DataFrame:
    """Return the `n` highest-rated titles in `genre` with at least ten ratings."""
    return reports.top_rated(*_load_aggregates_and_movies(spark, folder), genre, n=n)


def top_rated_per_genre(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the `n` highest-rated titles per genre, with no minimum rating count."""
    return reports.top_rated_per_genre(*_load_aggregates_and_movies(spark, folder), n)


def avg_rating_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating and rating count per release year, using the title's year suffix."""
    return reports.avg_rating_by_year(*_load_aggregates_and_movies(spark, folder))


def rating_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per release year, using the title's first parenthesized year."""
    aggregates, movies = _load_aggregates_and_movies(spark, folder)
    return reports.avg_rating_by_year(aggregates, movies, year_from_pattern).drop(
        "rating_count"
    )


def genre_ratings_with_live(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings per genre for the history, the live log and both combined."""
    history, live, movies = read_tables(
        spark, folder, "ratings", "rating_log", "movies"
    )
    return reports.genre_ratings_by_source(history, live, movies)


def approx_users_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who have rated each genre."""
    return reports.approx_users_per_genre(
        *read_tables(spark, folder, "ratings", "movies")
    )


def frequent_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that each account for at least 0.1% of all ratings."""
    return reports.frequent_titles(*_load_aggregates_and_movies(spark, folder))
