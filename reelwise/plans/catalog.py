"""Queries over the catalog, and the catalog joined to the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import catalog, merged
from reelwise.sources.tables import read_table, read_tables


def merged_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich ratings with title, genres and year, registering the result and inputs as SQL views."""
    merged.register_views(*read_tables(spark, folder, "movies", "ratings"))
    return spark.table("merged")


def release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each title's year with both rules to find where the reports and dashboard disagree."""
    return catalog.compare_year_rules(read_table(spark, folder, "movies"))


def movie_genre_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each catalog row into one row per genre."""
    movies = read_table(spark, folder, "movies")
    return catalog.explode_genres(movies).select("movie_id", "title", "genre")


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct genres in the genre picker's display order."""
    return catalog.genre_vocabulary(read_table(spark, folder, "movies"))


def ratings_in_genre(
    spark: SparkSession, folder: str, genre: str = "Action"
) -> DataFrame:
    """Return all ratings, with titles, for movies whose genre list contains ``genre``."""
    movies, ratings = read_tables(spark, folder, "movies", "ratings")
    titles = catalog.filter_genre(movies, genre).select("movie_id", "title")
    return merged.enrich_ratings(ratings, titles, "inner")


def movie_posters(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalog row with its poster, falling back to the placeholder."""
    movies, responses = read_tables(spark, folder, "movies", "poster_responses")
    return catalog.attach_posters(movies.select("movie_id", "title"), responses)


def missing_poster_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the search keys that have no response from the poster service yet."""
    return catalog.missing_poster_keys(
        *read_tables(spark, folder, "movies", "poster_responses")
    )
