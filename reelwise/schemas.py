"""Schemas of the service's tables. IDs are 64-bit and ``rated_at`` is in epoch seconds."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MOVIES = "movie_id bigint, title string, genres string"
RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
SUBMISSIONS = "submission_id bigint, submitted_at timestamp, user_id bigint, title string, rating double"
MESSAGES = "arrived_at timestamp, payload string"
NUMBERED_MESSAGES = f"message_id bigint, {MESSAGES}"
REJECTED_MESSAGES = f"{MESSAGES}, reason string"
USER_FACTORS = "user_id bigint, features array<float>"
MOVIE_FACTORS = "movie_id bigint, features array<float>"
STORED_LISTS = "store_key string, payload string"
LOOKUP_REQUESTS = "request_id bigint, requested_at timestamp, user_id bigint"
POSTER_RESPONSES = "search_key string, body string"

RATING_KEY_COLUMNS = ("user_id", "movie_id")
RATING_COLUMNS = (*RATING_KEY_COLUMNS, "rating", "rated_at")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    fields = StructType.fromDDL(schema).fields
    return df.select([df[field.name].cast(field.dataType) for field in fields])
