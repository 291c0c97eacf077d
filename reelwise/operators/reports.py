"""Count and average aggregations over the movie catalog and ratings.

Ratings are always pre-aggregated by movie before being joined to the catalog. The join then
shuffles one row per movie instead of one per rating, so popular movies do not cause skew.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import finite_or_null, is_finite
from reelwise.functions.titles import year_from_pattern, year_from_suffix
from reelwise.operators import catalog
from reelwise.operators.catalog import YearRule
from reelwise.operators.frames import all_not_null
from reelwise.operators.joins import lookup_join
from reelwise.operators.profiling import NumericProfile
from reelwise.operators.quantiles import row_weight
from reelwise.operators.ranking import top_n, top_per_group
from reelwise.scratch import materialize

# Years have four digits, so this is an upper bound on the number of distinct years.
_MAX_YEARS = 10_000


def total_movies(movies: DataFrame) -> DataFrame:
    """Count the catalog rows."""
    return movies.agg(F.count("*").alias("total_movies"))


def total_users(ratings: DataFrame) -> DataFrame:
    """Return the exact number of distinct users."""
    return ratings.agg(F.count_distinct("user_id").alias("total_users"))


def _total_ratings(weight: str | None) -> Column:
    return F.zeroifnull(F.sum(row_weight(weight))).alias("total_ratings")


def total_ratings(ratings: DataFrame, weight: str | None = None) -> DataFrame:
    """Count the rating rows, weighted by the ``weight`` column if one is given."""
    return ratings.agg(_total_ratings(weight))


def overview_totals(
    movies: DataFrame, ratings: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return the movie, user and rating totals in one row, scanning each table once."""
    totals = ratings.agg(
        F.count_distinct("user_id").alias("total_users"), _total_ratings(weight)
    )
    return totals.select(total_movies(movies).scalar().alias("total_movies"), "*")


def genre_counts(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre in the catalog."""
    return (
        catalog.explode_genres(movies)
        .groupBy("genre")
        .agg(F.count("*").alias("movie_count"))
    )


def top_genres(movies: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most frequent genres."""
    return top_n(genre_counts(movies), [F.desc("movie_count"), "genre"], n)


def _top_years_by_movie_count(
    movies_with_year: DataFrame, count_expr: Column, n: int
) -> DataFrame:
    counts = movies_with_year.groupBy("release_year").agg(
        count_expr.alias("movie_count")
    )
    return top_n(counts, [F.desc("movie_count"), "release_year"], n)


def top_years(
    movies: DataFrame, n: int = 10, rule: YearRule = year_from_suffix
) -> DataFrame:
    """Return the ``n`` release years with the most catalog rows."""
    return _top_years_by_movie_count(
        catalog.with_known_year(movies, rule), F.count("*"), n
    )


def movies_per_year(movies: DataFrame, rule: YearRule = year_from_pattern) -> DataFrame:
    """Rank all release years by their number of catalog rows with a non-null ``movie_id``."""
    return _top_years_by_movie_count(
        catalog.with_known_year(movies, rule), F.count("movie_id"), _MAX_YEARS
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the rows per rating value. Null and non-finite ratings are grouped under null."""
    finite_rating = finite_or_null(F.col("rating")).alias("rating")
    return ratings.groupBy(finite_rating).agg(F.count("*").alias("rating_count"))


def rating_profile(counts: DataFrame) -> NumericProfile:
    """Profile the finite ratings from the materialized output of :func:`rating_counts`."""
    return NumericProfile(counts, ["rating"], weight="rating_count")


def rating_statistics(counts: DataFrame) -> DataFrame:
    """Compute the min, max, mean and median of the finite ratings, and the count of all ratings.

    ``counts`` is the materialized output of :func:`rating_counts`. The median is exact and not
    interpolated: if there are two middle values, the lower one is used.
    """
    profile = rating_profile(counts)
    extent = profile.extents["rating"]
    stats = {
        "min_rating": extent.low,
        "max_rating": extent.high,
        "mean_rating": extent.mean,
        "median_rating": profile.lower_median("rating"),
    }
    return total_ratings(counts, "rating_count").select(
        *[F.lit(value).cast("double").alias(name) for name, value in stats.items()],
        F.col("total_ratings").alias("total_count"),
    )


def _rating_agg_exprs(rating: Column) -> list[Column]:
    return [
        F.count("*").alias("rating_count"),
        F.count(rating).alias("finite_count"),
        F.sum(rating).alias("rating_sum"),
    ]


def aggregate_ratings_by_movie(ratings: DataFrame) -> DataFrame:
    """Compute each movie's total rating count, and the count and sum of its finite ratings.

    The operators below take these aggregates as input. A streaming query can also maintain them.
    """
    return ratings.groupBy("movie_id").agg(
        *_rating_agg_exprs(finite_or_null(F.col("rating")))
    )


class RatingAggregates(NamedTuple):
    """The rating aggregates required by the reports, each with a ``rating_count`` column."""

    by_user: DataFrame
    by_movie: DataFrame
    by_rating: DataFrame


def roll_up(ratings: DataFrame) -> RatingAggregates:
    """Materialize the aggregates by user, movie and rating value in a single scan.

    The last two match :func:`aggregate_ratings_by_movie` and :func:`rating_counts`.
    """
    keys = ("user_id", "movie_id", "rating")
    finite_rating = finite_or_null(F.col("rating"))
    grouped_by = F.coalesce(*[F.when(F.grouping(key) == 0, key) for key in keys])
    aggregates = materialize(
        ratings.withColumns({"rating": finite_rating, "value": finite_rating})
        .groupingSets([[key] for key in keys], *keys)
        .agg(grouped_by.alias("grouped_by"), *_rating_agg_exprs(F.col("value"))),
        "rollup",
        partition_by=["grouped_by"],
    )

    def select_grouping(key: str, *extra_columns: str) -> DataFrame:
        return aggregates.filter(F.col("grouped_by") == key).select(
            key, "rating_count", *extra_columns
        )

    return RatingAggregates(
        select_grouping("user_id"),
        select_grouping("movie_id", "finite_count", "rating_sum"),
        select_grouping("rating"),
    )


def roll_up_movie_aggregates(
    movie_aggs: DataFrame, movies: DataFrame, *group_columns: str, how: str = "inner"
) -> DataFrame:
    """Sum per-movie aggregates by catalog columns, counting a movie once per catalog row."""
    catalog_counts = movies.groupBy("movie_id", *group_columns).agg(
        F.count("*").alias("copies")
    )
    multiplicity = F.nvl("copies", F.lit(1))
    weighted_sums = [
        F.sum(F.col(name) * multiplicity).alias(name)
        for name in ("rating_count", "finite_count", "rating_sum")
    ]
    return (
        movie_aggs.join(catalog_counts, "movie_id", how)
        .groupBy(*group_columns)
        .agg(*weighted_sums)
    )


def _compute_avg_ratings(aggregates: DataFrame, *group_columns: str) -> DataFrame:
    mean = F.try_divide("rating_sum", "finite_count")
    return aggregates.select(*group_columns, mean.alias("avg_rating"), "rating_count")


def filter_by_min_ratings(groups: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Keep groups with a ``rating_count`` of at least ``min_ratings``, to exclude noisy means."""
    return groups.filter(F.col("rating_count") >= min_ratings)


def title_ratings(movie_aggs: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean rating and rating count per title.

    Movies sharing a title are combined. Movies missing from the catalog are grouped under null.
    """
    return _compute_avg_ratings(
        roll_up_movie_aggregates(movie_aggs, movies, "title", how="left"), "title"
    )


def avg_rating_by_year(
    movie_aggs: DataFrame, movies: DataFrame, rule: YearRule = year_from_suffix
) -> DataFrame:
    """Compute the mean rating and rating count per release year, in ascending year order.

    The mean is taken over individual ratings, not over movies.
    """
    year_aggs = roll_up_movie_aggregates(
        movie_aggs, catalog.with_known_year(movies, rule), "release_year"
    )
    return _compute_avg_ratings(year_aggs, "release_year").orderBy("release_year")


def top_rated(
    movie_aggs: DataFrame,
    movies: DataFrame,
    genre: str = "Action",
    min_ratings: int = 10,
    n: int = 10,
    match: str = "substring",
) -> DataFrame:
    """Return the top ``n`` titles in ``genre`` by mean rating."""
    title_aggs = roll_up_movie_aggregates(
        movie_aggs, catalog.filter_genre(movies, genre, match), "title"
    )
    titles = filter_by_min_ratings(
        _compute_avg_ratings(title_aggs, "title"), min_ratings
    )
    return top_n(titles, [F.desc("avg_rating"), "title"], n).select(
        "place", *titles.columns
    )


def top_rated_per_genre(
    movie_aggs: DataFrame, movies: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` titles per genre by mean rating, counting only finite ratings.

    As in :func:`top_rated`, a genre is matched as a substring of each movie's genre list.
    """
    valid_aggs = movie_aggs.filter(F.col("finite_count") > 0)
    title_aggs = roll_up_movie_aggregates(
        valid_aggs, movies.filter(all_not_null("title")), "genres", "title"
    )
    # Neither side is partitioned by ``genres`` yet, so AQE can split skewed partitions in this join.
    titles = (
        title_aggs.join(catalog.contained_genres(movies), "genres")
        .groupBy("genre", "title")
        .agg(
            (F.sum("rating_sum") / F.sum("finite_count")).alias("avg_rating"),
            F.sum("finite_count").alias("rating_count"),
        )
    )
    top_titles = top_per_group(titles, "genre", [F.desc("avg_rating"), "title"], n)
    return top_titles.select("genre", "place", "title", "avg_rating", "rating_count")


def rated_catalog(movie_aggs: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the catalog rows of rated movies, each with its movie's ``rating_count``."""
    return lookup_join(
        movies, movie_aggs.select("movie_id", "rating_count"), "movie_id"
    )


def frequent_titles(
    movie_aggs: DataFrame, movies: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the titles with at least ``min_share`` of all ratings of movies with a non-null title.

    The counts are exact. A sketch over titles would require joining every rating to the catalog
    first, which is more expensive than aggregating by movie.
    """
    rated_titles = rated_catalog(
        movie_aggs, movies.select("movie_id", "title").filter(all_not_null("title"))
    )
    count_expr = F.sum("rating_count").alias("rating_count")
    total = rated_titles.agg(count_expr).scalar()
    return (
        rated_titles.groupBy("title")
        .agg(count_expr)
        .filter(F.col("rating_count") / total >= min_share)
    )


def genre_ratings_by_source(
    history: DataFrame, live: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute the count and mean of finite ratings per genre for the history, live log and both."""
    rating = F.col("rating")
    combined = history.withColumn("history", rating).unionByName(
        live.withColumn("live", rating), allowMissingColumns=True
    )
    per_movie = (
        combined.filter(is_finite(rating))
        .groupBy("movie_id")
        .agg(
            F.count("history").alias("history_count"),
            F.sum("history").alias("history_sum"),
            F.count("live").alias("live_count"),
            F.sum("live").alias("live_sum"),
            F.sum(rating).alias("rating_sum"),
        )
    )
    history_count = F.sum("history_count")
    live_count = F.sum("live_count")
    return (
        per_movie.join(catalog.distinct_movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            history_count.alias("history_count"),
            F.try_divide(F.sum("history_sum"), history_count).alias("history_avg"),
            live_count.alias("live_count"),
            F.try_divide(F.sum("live_sum"), live_count).alias("live_avg"),
            (F.sum("rating_sum") / (history_count + live_count)).alias("avg_rating"),
        )
    )


def approx_users_per_genre(
    ratings: DataFrame, movies: DataFrame, precision: int = 14
) -> DataFrame:
    """Compute the exact rating count and approximate distinct user count per genre.

    Builds one HyperLogLog sketch of users per movie, with at most ``2 ** precision`` registers, and
    merges the sketches by genre. The default precision has a standard error of 0.8%.
    """
    per_movie = (
        ratings.filter(all_not_null("user_id", "movie_id"))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("ratings"),
            F.hll_sketch_agg("user_id", precision).alias("users"),
        )
    )
    return (
        per_movie.join(catalog.distinct_movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_count"),
        )
    )
