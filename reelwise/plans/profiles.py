"""Queries for the dashboard's previews and column profiles of the rating history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.titles import year_from_pattern
from reelwise.jobs import dashboard
from reelwise.operators import catalog, merged, profiling, reports
from reelwise.operators.profiling import NumericProfile
from reelwise.scratch import materialize, scratch_folder
from reelwise.session import run_concurrently
from reelwise.sources.tables import read_table, read_tables


def _load_ratings_and_movies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    ratings, movies = read_tables(spark, folder, "ratings", "movies")
    return ratings, catalog.with_release_year(movies, year_from_pattern)


def _build_rating_profile(spark: SparkSession, folder: str) -> NumericProfile:
    counts = reports.rating_counts(read_table(spark, folder, "ratings"))
    return reports.rating_profile(materialize(counts, "counts"))


def _profile_numeric_columns(
    spark: SparkSession, folder: str, figures: Callable[[NumericProfile], DataFrame]
) -> DataFrame:
    """Profile the rating columns and release year concurrently, without building the merged table."""
    ratings, movies = _load_ratings_and_movies(spark, folder)

    def profile_ratings() -> DataFrame:
        weighted_df = merged.weighted_ratings(ratings, movies)
        return figures(NumericProfile(weighted_df, weight=merged.WEIGHT_COLUMN))

    def profile_years() -> DataFrame:
        weighted_df = merged.weighted_catalog(
            reports.aggregate_ratings_by_movie(ratings), movies, "release_year"
        )
        return figures(
            NumericProfile(
                materialize(weighted_df, "years"), weight=merged.WEIGHT_COLUMN
            )
        )

    rating_stats, year_stats = run_concurrently(spark, [profile_ratings, profile_years])
    return rating_stats.unionByName(year_stats)


def dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build all nine dashboard views, and list the stored datasets with their row counts."""
    movies, ratings = read_tables(spark, folder, "movies", "ratings")
    return dashboard.build_dashboard(
        movies, ratings, scratch_folder(spark, "dashboard")
    )


def preview_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten catalog rows, ordered by id, title and genres."""
    return profiling.preview(read_table(spark, folder, "movies"), dashboard.MOVIE_ORDER)


def preview_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten ratings, ordered by user, timestamp, movie and rating."""
    return profiling.preview(
        read_table(spark, folder, "ratings"), dashboard.RATING_ORDER
    )


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overview's rating statistics, including exact quartiles, before any join."""
    return _build_rating_profile(spark, folder).summary().drop("column_name")


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the ratings with ten equal-width bins."""
    bins = _build_rating_profile(spark, folder).histograms(dashboard.RATING_BINS)
    return bins.drop("column_name").withColumnRenamed("value_count", "rating_count")


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each merged ratings column as numeric or categorical and report its completeness."""
    ratings, movies = _load_ratings_and_movies(spark, folder)
    movie_aggs = reports.aggregate_ratings_by_movie(ratings)
    rating_kinds, catalog_kinds = (
        profiling.summarize_column_kinds(weighted_df, merged.WEIGHT_COLUMN)
        for weighted_df in (
            merged.weighted_ratings(ratings, movies),
            merged.weighted_catalog(
                movie_aggs, movies, "title", "genres", "release_year"
            ),
        )
    )
    return rating_kinds.unionByName(catalog_kinds)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of the merged numeric columns."""
    return _profile_numeric_columns(spark, folder, NumericProfile.summary)


def approx_numeric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of the merged numeric columns in a single pass."""
    return profiling.approx_quartiles(
        merged.enrich_ratings(*_load_ratings_and_movies(spark, folder))
    )


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each merged numeric column."""
    return _profile_numeric_columns(spark, folder, NumericProfile.histograms)


def box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each merged numeric column."""
    return _profile_numeric_columns(spark, folder, NumericProfile.boxes)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise Pearson correlations of the merged numeric columns."""
    return profiling.correlation_matrix(
        merged.enrich_ratings(*_load_ratings_and_movies(spark, folder))
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ratings per title and per genre combination."""
    ratings, movies = read_tables(spark, folder, "ratings", "movies")
    rated_movies = reports.rated_catalog(
        reports.aggregate_ratings_by_movie(ratings), movies
    )
    return profiling.value_counts(rated_movies, weight="rating_count")


def top_categories(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` titles and top ``n`` genre combinations by rating count."""
    return profiling.top_values(category_counts(spark, folder), n)


def rating_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return every merged rating, numbered in chronological order for the line chart."""
    replicated_ratings = merged.replicate_ratings_by_weight(
        *read_tables(spark, folder, "ratings", "movies")
    )
    return profiling.numeric_series(
        replicated_ratings, ["rating"], dashboard.SERIES_ORDER
    )
