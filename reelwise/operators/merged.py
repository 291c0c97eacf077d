"""The merged ratings: each rating with every catalog row of its movie, or with nulls.

With a large catalog that join shuffles all ratings. Figures on single columns don't need it: they
can be had from two weighted tables, one with the ratings' columns and one with the catalog's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.catalog import with_release_year
from reelwise.operators.frames import fits_broadcast
from reelwise.operators.joins import lookup_join, should_use_shuffle_hash_join
from reelwise.operators.reports import roll_up_movie_aggregates
from reelwise.scratch import materialize

WEIGHT_COLUMN = "merged_rows"


def enrich_ratings(
    ratings: DataFrame, movies: DataFrame, how: str = "left"
) -> DataFrame:
    """The merged ratings row by row. With ``how="inner"``, ratings of unknown movies drop out."""
    return lookup_join(
        ratings, movies, "movie_id", how, hashed=should_use_shuffle_hash_join(movies)
    )


def register_views(movies: DataFrame, ratings: DataFrame) -> None:
    """Offer ``movies``, ``ratings`` and their join ``merged`` to SQL.

    The join is a plain one, so that filters on the view reach the scans. With both sides read from
    tables, adaptive execution splits the partitions of a much-rated movie. A large catalog is
    hashed, so that a task holds its share of the movies and none of the ratings.
    """
    catalog = with_release_year(movies)
    catalog.createOrReplaceTempView("movies")
    ratings.createOrReplaceTempView("ratings")
    columns = ratings.columns + catalog.drop("movie_id").columns
    lookup = (
        catalog.hint("shuffle_hash")
        if should_use_shuffle_hash_join(catalog)
        else catalog
    )
    ratings.join(lookup, "movie_id", "left").select(columns).createOrReplaceTempView(
        "merged"
    )


def weighted_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The ratings, each with the number of merged rows that it makes as its ``WEIGHT``.

    Only the ids with several catalog rows matter for that. They are usually few enough to
    broadcast even if the catalog is not, which writing them down reveals.
    """
    repeated = (
        movies.groupBy("movie_id")
        .agg(F.count("*").alias(WEIGHT_COLUMN))
        .filter(F.col(WEIGHT_COLUMN) > 1)
    )
    if not fits_broadcast(repeated):
        repeated = materialize(repeated, "repeated")
    return lookup_join(ratings, repeated, "movie_id", "left").fillna({WEIGHT_COLUMN: 1})


def replicate_ratings_by_weight(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The merged ratings row by row, but without the catalog's columns."""
    copies = F.explode(F.sequence(F.lit(1), WEIGHT_COLUMN))
    return (
        weighted_ratings(ratings, movies)
        .withColumn(WEIGHT_COLUMN, copies)
        .drop(WEIGHT_COLUMN)
    )


def weighted_catalog(tallies: DataFrame, movies: DataFrame, *names: str) -> DataFrame:
    """The combinations of some catalog columns, with their number of merged rows as ``WEIGHT``."""
    pooled = roll_up_movie_aggregates(tallies, movies, *names, how="left")
    return pooled.select(*names, F.col("rating_count").alias(WEIGHT_COLUMN))
