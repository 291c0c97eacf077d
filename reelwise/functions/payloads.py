"""JSON serialization and parsing for rating messages, recommendation lists and poster responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemas and constants shared with the web front end, the store and the poster service.
MESSAGE_TYPE = (
    "struct<userId: bigint, movieId: bigint, rating: double, timestamp: bigint>"
)
LIST_TYPE = "array<struct<movieId: bigint, rating: double>>"
POSTER_RESPONSE_TYPE = "struct<Response: string, Poster: variant>"
USER_KEY_PREFIX = "user:"
POSTER_FOUND = "True"
NO_POSTER = "N/A"
PLACEHOLDER_POSTER = "assets/placeholder.png"

_ARRAY_END_PATTERN = r"\]\s*[,}]"


def parse_json(text: Column, data_type: str, allow_non_finite: bool = False) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, or return null.

    Plain ``from_json`` ignores trailing content, coerces an object to a single-element array and
    turns mistyped fields into null. Wrapping the text in an envelope detects all three cases: the
    envelope is then unterminated, contains a second item, or is flagged as a corrupt record.

    The input could itself close the envelope's array. Any input that might do so must also parse
    as an object field value, and only a single JSON value passes both checks.
    """
    options = {
        "columnNameOfCorruptRecord": "damaged",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
    }

    def parse_in_envelope(prefix: str, suffix: str, *fields: str) -> Column:
        wrapped = F.concat(F.lit(prefix), text, F.lit(suffix + ',"closed":true}'))
        return F.from_json(
            wrapped, ", ".join([*fields, "closed boolean, damaged string"]), options
        )

    envelope = parse_in_envelope('{"items":[', "]", f"items array<{data_type}>")
    may_close_array = text.contains("]") & text.rlike(_ARRAY_END_PATTERN)
    is_single_value = ~may_close_array | parse_in_envelope('{"value":', "")["closed"]

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["damaged"].isNull()
            & parsed["closed"]
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(is_valid & is_single_value, parsed["items"][0])

    # Bind the envelope to a lambda argument so it is parsed once rather than once per reference.
    return F.transform(F.array(envelope), unwrap)[0]


def message_payload(
    user_id: Column, movie_id: Column, rating: Column, rated_at: Column
) -> Column:
    """Serialize a rating as a JSON message for the topic."""
    return F.to_json(F.struct(user_id, movie_id, rating, rated_at).cast(MESSAGE_TYPE))


def user_key(user_id: Column) -> Column:
    """Build the store key for a user's recommendation list."""
    return F.concat(F.lit(USER_KEY_PREFIX), user_id.cast("string"))


def key_owner(store_key: Column) -> Column:
    """Extract the user id from a canonical user key; null for ``user:007`` or ``session:7``."""
    user_id = F.substr(store_key, F.lit(len(USER_KEY_PREFIX) + 1)).try_cast("bigint")
    return F.when(user_key(user_id) == store_key, user_id)


def list_payload(entries: Column) -> Column:
    """Serialize an array of ``(movie id, score)`` structs as a JSON recommendation list."""
    return F.to_json(entries.cast(LIST_TYPE))


def list_entries(payload: Column) -> Column:
    """Parse a stored list into ``(movieId, rating)`` entries; null if any part is malformed."""

    def null_if_incomplete(entries: Column) -> Column:
        is_complete = F.forall(
            entries, lambda e: e["movieId"].isNotNull() & e["rating"].isNotNull()
        )
        return F.when(is_complete, entries)

    return F.transform(F.array(parse_json(payload, LIST_TYPE)), null_if_incomplete)[0]


def poster_url(body: Column) -> Column:
    """Extract the poster URL from a poster service response, or return null if there is none."""

    def extract_url(response: Column) -> Column:
        is_string = F.schema_of_variant(response["Poster"]) == "STRING"
        url = response["Poster"].cast("string")
        return F.when(
            (response["Response"] == POSTER_FOUND) & is_string & (url != NO_POSTER), url
        )

    return F.transform(F.array(parse_json(body, POSTER_RESPONSE_TYPE)), extract_url)[0]
