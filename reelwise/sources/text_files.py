"""Delimited catalog and rating files: one record per line, no header, no quoting, no trimming."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.numbers import parse_decimal, parse_integer
from reelwise.schemas import RATING_COLUMNS

# Default field separator and character encoding.
SEPARATOR = "::"
ENCODING = "ISO-8859-1"


def _read_fields(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...],
    separator: str,
    encoding: str,
) -> DataFrame:
    """Read fields as string columns. Empty and missing fields are null; extra ones are ignored.

    The CSV reader is avoided because it skips lines containing only tabs or control characters,
    which count as records here.
    """
    fields = (
        spark.read.text(path)
        .filter(F.trim("value") != "")
        .select(F.decode(F.col("value").cast("binary"), encoding).alias("line"))
        .select(F.split("line", re.escape(separator), len(columns) + 1).alias("fields"))
    )
    return fields.select(
        [
            F.nullif(F.get("fields", i), F.lit("")).alias(name)
            for i, name in enumerate(columns)
        ]
    )


def read_movies(
    spark: SparkSession, path: str, separator: str = SEPARATOR, encoding: str = ENCODING
) -> DataFrame:
    """Read ``movie id::title::genres`` lines. A malformed ID is null; other fields are kept."""
    fields = _read_fields(
        spark, path, ("movie_id", "title", "genres"), separator, encoding
    )
    return fields.withColumn("movie_id", parse_integer(F.col("movie_id")))


def read_ratings(
    spark: SparkSession, path: str, separator: str = SEPARATOR, encoding: str = ENCODING
) -> DataFrame:
    """Read ``user id::movie id::rating::epoch seconds`` lines. Malformed fields are null."""
    return _read_fields(spark, path, RATING_COLUMNS, separator, encoding).select(
        parse_integer(F.col("user_id")).alias("user_id"),
        parse_integer(F.col("movie_id")).alias("movie_id"),
        parse_decimal(F.col("rating")).alias("rating"),
        parse_integer(F.col("rated_at")).alias("rated_at"),
    )
