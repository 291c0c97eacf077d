"""Readers for the service's tables, stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas
from reelwise.sources.logs import AppendTable

TABLE_SCHEMAS = {
    "movies": schemas.MOVIES,
    "ratings": schemas.RATINGS,
    "rating_log": schemas.RATINGS,
    "submissions": schemas.SUBMISSIONS,
    "rating_messages": schemas.NUMBERED_MESSAGES,
    "user_factors": schemas.USER_FACTORS,
    "movie_factors": schemas.MOVIE_FACTORS,
    "stored_lists": schemas.STORED_LISTS,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "poster_responses": schemas.POSTER_RESPONSES,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table as a stream of its existing and new files."""
    return AppendTable(
        spark, table_path(folder, name), TABLE_SCHEMAS[name]
    ).read_stream()
