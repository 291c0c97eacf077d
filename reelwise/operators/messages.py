"""Validate form submissions, encode them as messages, and decode messages into ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import is_finite, on_scale
from reelwise.functions.payloads import MESSAGE_TYPE, message_payload, parse_json
from reelwise.operators.catalog import resolve_titles
from reelwise.operators.ratings import drop_incomplete
from reelwise.schemas import RATING_COLUMNS

# Inclusive range of user ids that the entry form accepts.
FORM_USER_ID_RANGE = (1, 9999)

VALID = "valid"

_MESSAGE_KEYS = dict(zip(RATING_COLUMNS, ("userId", "movieId", "rating", "timestamp")))


def check_submissions(
    submissions: DataFrame, users: tuple[int, int] = FORM_USER_ID_RANGE, **scale: float
) -> DataFrame:
    """Add a validation ``status``: ``bad_user``, ``bad_rating`` or ``valid``, checked in order.

    ``scale`` may set the ``low``, ``high`` and ``step`` of the rating scale.
    """
    user_id = F.col("user_id")
    return submissions.withColumn(
        "status",
        F.when(user_id.isNull() | ~user_id.between(*users), "bad_user")
        .when(~on_scale(F.col("rating"), **scale), "bad_rating")
        .otherwise(VALID),
    )


def filter_valid_submissions(
    submissions: DataFrame, users: tuple[int, int] = FORM_USER_ID_RANGE, **scale: float
) -> DataFrame:
    """Keep the submissions that are within the entry form's limits."""
    validated = check_submissions(submissions, users, **scale)
    return validated.filter(F.col("status") == VALID).drop("status")


def with_rated_at(df: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add ``rated_at`` in whole epoch seconds, from ``timestamp`` or else the current time."""
    return df.withColumn(
        "rated_at",
        F.unix_seconds(F.current_timestamp() if timestamp is None else timestamp),
    )


def submissions_to_ratings(submissions: DataFrame, title_ids: DataFrame) -> DataFrame:
    """Convert valid submissions of known titles to ratings, timestamped with ``submitted_at``."""
    timestamped = with_rated_at(
        filter_valid_submissions(submissions), F.col("submitted_at")
    )
    title_ratings = timestamped.select("user_id", "title", "rating", "rated_at")
    return resolve_titles(title_ratings, title_ids).select(*RATING_COLUMNS)


def encode_messages(ratings: DataFrame) -> DataFrame:
    """Serialize each complete rating as a JSON ``payload``."""
    payload = message_payload(*map(F.col, RATING_COLUMNS))
    return drop_incomplete(ratings).select(payload.alias("payload"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into a ``status`` and the four rating columns (null unless ``valid``).

    The error statuses, in order of precedence, are ``malformed`` (not a single JSON object, or a
    field of the wrong type), ``missing_field`` and ``not_finite``. Value ranges are not validated.
    Also supports streaming DataFrames.
    """
    payload = F.col("payload")
    fields = F.col("_fields")
    is_non_finite = fields["rating"].isNotNull() & ~is_finite(fields["rating"])
    # A parser that accepts NaN also accepts quoted "NaN" and variants such as +INF. After replacing
    # the token with a digit, only the unquoted NaN, Infinity and -Infinity still parse.
    has_invalid_literal = parse_json(
        F.regexp_replace(payload, "NaN|Infinity", "0"), MESSAGE_TYPE
    ).isNull()
    has_missing_field = F.greatest(
        *[fields[key].isNull() for key in _MESSAGE_KEYS.values()]
    )
    status = (
        F.when(fields.isNull(), "malformed")
        .when(is_non_finite & has_invalid_literal, "malformed")
        .when(has_missing_field, "missing_field")
        .when(is_non_finite, "not_finite")
        .otherwise(VALID)
    )
    # Use a generator so the payload is parsed once; a projection would be inlined into each filter.
    parsed = F.explode(
        F.array(parse_json(payload, MESSAGE_TYPE, allow_non_finite=True))
    )
    is_valid = ~has_missing_field & ~is_non_finite
    return messages.withColumn("_fields", parsed).select(
        *messages.columns,
        status.alias("status"),
        *[
            F.when(is_valid, fields[key]).alias(name)
            for name, key in _MESSAGE_KEYS.items()
        ],
    )


def split_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into valid ratings and rejected messages with a ``reason``."""
    is_valid = F.col("status") == VALID
    return (
        decoded.filter(is_valid).select(*RATING_COLUMNS),
        decoded.filter(~is_valid)
        .drop(*RATING_COLUMNS)
        .withColumnRenamed("status", "reason"),
    )


def extract_valid_ratings(messages: DataFrame) -> DataFrame:
    """Decode messages and return the ratings from the valid ones."""
    return split_rejects(decode_messages(messages))[0]
