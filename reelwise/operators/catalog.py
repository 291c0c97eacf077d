"""Movie catalog transformations for release years, genres, titles and posters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.payloads import PLACEHOLDER_POSTER, poster_url
from reelwise.functions.titles import (
    split_genres,
    has_genre,
    title_search_key,
    year_from_pattern,
    year_from_suffix,
)
from reelwise.operators.frames import all_not_null
from reelwise.operators.joins import lookup_join
from reelwise.operators.ranking import add_row_index

YearRule = Callable[[Column], Column]


def with_release_year(
    movies: DataFrame, rule: YearRule = year_from_suffix
) -> DataFrame:
    """Add ``release_year``, parsed from the title using ``rule``."""
    return movies.withColumn("release_year", rule(F.col("title")))


def with_known_year(movies: DataFrame, rule: YearRule = year_from_suffix) -> DataFrame:
    """Add ``release_year`` and drop rows where it is null."""
    return with_release_year(movies, rule).filter(all_not_null("release_year"))


def compare_year_rules(movies: DataFrame) -> DataFrame:
    """Parse each title's year with both the report and dashboard rules, and flag mismatches."""
    years = movies.select(
        "movie_id",
        "title",
        year_from_suffix(F.col("title")).alias("suffix_year"),
        year_from_pattern(F.col("title")).alias("pattern_year"),
    )
    return years.withColumn(
        "years_differ", ~F.equal_null("suffix_year", "pattern_year")
    )


def filter_genre(df: DataFrame, genre: str, match_mode: str = "substring") -> DataFrame:
    """Keep the rows whose ``genres`` match ``genre``, as a ``substring`` or as a ``regex``."""
    return df.filter(has_genre(F.col("genres"), genre, match_mode))


def explode_genres(movies: DataFrame) -> DataFrame:
    """Split ``genres`` and explode it into a new ``genre`` column."""
    return movies.withColumn("genre", F.explode(split_genres(F.col("genres"))))


def distinct_movie_genres(movies: DataFrame) -> DataFrame:
    """Return distinct ``(movie_id, genre)`` pairs, excluding null IDs and empty genres."""
    return (
        explode_genres(movies)
        .filter(all_not_null("movie_id") & (F.col("genre") != ""))
        .select("movie_id", "genre")
        .distinct()
    )


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Return the distinct genres with their 1-based index (``place``) in code point order."""
    indexed = add_row_index(
        explode_genres(movies).select("genre").distinct(), ["genre"], "index"
    )
    return indexed.select("genre", (F.col("index") + 1).cast("int").alias("place"))


def contained_genres(movies: DataFrame) -> DataFrame:
    """Pair each distinct ``genres`` list with every non-empty ``genre`` that is a substring of it.

    ``Musical`` matches ``Musical`` and, if any movie has that genre, ``Music``. To avoid a cross
    join of genres and lists, each genre is expanded into substrings of every known genre length,
    which are then equi-joined to the vocabulary.
    """
    exploded = explode_genres(movies.select("genres").distinct()).filter(
        F.col("genre") != ""
    )
    vocabulary = exploded.select("genre").distinct()
    # Slicing bytes takes constant time, whereas slicing characters scans from the start.
    genre_bytes = F.col("genre").cast("binary")
    size = F.col("size")
    starts = F.sequence(F.lit(1), F.length(genre_bytes) - size + 1)
    substrings = F.transform(
        starts, lambda start: genre_bytes.substr(start, size).cast("string")
    )
    # Key substrings by a hash of the source genre to avoid shuffling its potentially long text.
    genre_hash = F.sha2(genre_bytes, 256).alias("piece")
    substring_matches = (
        vocabulary.withColumn(
            "sizes", vocabulary.agg(F.collect_set(F.length(genre_bytes))).scalar()
        )
        .select("genre", F.explode("sizes").alias("size"))
        .filter(size <= F.length(genre_bytes))
        .select(genre_hash, F.array_distinct(substrings).alias("substrings"))
        .select("piece", F.explode("substrings").alias("genre"))
        .join(vocabulary, "genre", "left_semi")
    )
    return (
        exploded.select("genres", genre_hash)
        .join(substring_matches, "piece")
        .drop("piece")
        .distinct()
    )


def title_ids(movies: DataFrame) -> DataFrame:
    """Return the lowest ``movie_id`` for each ``title``."""
    title_lookup = movies.groupBy("title").agg(F.min("movie_id").alias("movie_id"))
    return title_lookup.filter(all_not_null("title", "movie_id"))


def resolve_titles(df: DataFrame, title_lookup: DataFrame) -> DataFrame:
    """Add ``movie_id`` from :func:`title_ids` by exact title match, dropping unmatched rows."""
    return lookup_join(df, title_lookup, "title")


def attach_posters(
    movies: DataFrame, responses: DataFrame, placeholder: str = PLACEHOLDER_POSTER
) -> DataFrame:
    """Add each title's ``search_key`` and look up its ``poster`` in the cached responses."""
    posters = responses.select("search_key", poster_url(F.col("body")).alias("poster"))
    keyed_movies = movies.withColumn("search_key", title_search_key(F.col("title")))
    return lookup_join(keyed_movies, posters, "search_key", "left").select(
        *keyed_movies.columns, F.coalesce("poster", F.lit(placeholder)).alias("poster")
    )


def missing_poster_keys(movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the search keys that have no cached response, with the movie count for each."""
    return (
        movies.groupBy(title_search_key(F.col("title")).alias("search_key"))
        .agg(F.count("*").alias("movie_count"))
        .filter(F.col("search_key") != "")
        .join(responses.select("search_key"), "search_key", "left_anti")
    )
