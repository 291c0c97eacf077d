"""Tests for submission handling and message serialization. Malformed payloads are synthetic."""

import json
import random
import time
from math import isfinite, nan

from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.operators import messages
from tests.awkward_tables import epoch_to_datetime
from tests.support import assert_same_rows, collect_tuples


def payload(user="1", rating="4.5", timestamp="300", extra=""):
    fields = (
        f'"userId": {user}, "movieId": 3, "rating": {rating}, "timestamp": {timestamp}'
    )
    return "{" + fields + extra + "}"


EXPECTED_STATUSES = {
    payload(): "valid",
    payload(rating="4"): "valid",
    payload(rating="-9e0", user=str(-(2**63))): "valid",
    payload(
        extra=', "client": {"rating": "NaN"}, "damaged": 1, "UserId": "x"'
    ): "valid",
    payload(extra=f', "comment": "{"Infinity " * 20_000}"'): "valid",
    f"\n {payload()} \n": "valid",
    payload(rating="NaN"): "not_finite",
    payload(rating="-Infinity", extra=', "note": "NaN"'): "not_finite",
    payload(rating="1e999"): "not_finite",
    payload(user="null"): "missing_field",
    payload(user="null", rating="NaN"): "missing_field",
    payload().lower(): "missing_field",
    "{}": "missing_field",
    payload(rating='"NaN"', extra=', "client": {"rating": 0}'): "malformed",
    payload(rating='"+INF"'): "malformed",
    payload(rating="+INF"): "malformed",
    payload(rating='"4.5"'): "malformed",
    payload(rating='""'): "malformed",
    payload(rating="true"): "malformed",
    payload(user="1.0"): "malformed",
    payload(user="[1]"): "malformed",
    payload(user=str(2**63)): "malformed",
    payload(user="null", timestamp="3.5"): "malformed",
    payload() + payload(): "malformed",
    f"{payload()},{payload()}": "malformed",
    f"[{payload()}]": "malformed",
    payload() + '],"x":[1': "malformed",
    payload() + '],"closed":true} any junk': "malformed",
    payload() + ',"closed":true} any junk': "malformed",
    payload().replace('"', "'"): "malformed",
    payload()[:-1]: "malformed",
    "null": "malformed",
    " ": "malformed",
    None: "malformed",
}


def test_decode_assigns_first_matching_status(frame):
    decoded = messages.decode_messages(
        frame([(text,) for text in EXPECTED_STATUSES], "payload string")
    )
    rows = decoded.collect()
    assert {row.payload: row.status for row in rows} == EXPECTED_STATUSES
    for row in rows:
        assert {row[name] is None for name in schemas.RATING_COLUMNS} == {
            row.status != "valid"
        }


def classify_with_python_parser(text):
    try:
        fields = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    rating, *integers = map(fields.get, ("rating", "userId", "movieId", "timestamp"))
    integers_valid = all(
        v is None or (type(v) is int and -(2**63) <= v < 2**63) for v in integers
    )
    if not integers_valid or (rating is not None and type(rating) not in (int, float)):
        return "malformed"
    if rating is None or None in integers:
        return "missing_field"
    return "valid" if isfinite(rating) else "not_finite"


def test_fuzzed_message_statuses_match_python_parser(frame):
    rng = random.Random(1)
    fragments = [
        *'{}[]",:.-+eE0 9\\/\n\t\x00é',
        "",
        "null",
        "NaN",
        "Infinity",
        "true",
        "\ufeff",
    ]
    payloads = set()
    for _ in range(5000):
        text = payload(
            rating=rng.choice(["4.5", "3", "NaN"]), extra=', "tags": ["a", {}]'
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randint(0, 3) :]
            )
        payloads.add(text)
    tokens = [
        "]",
        "],",
        "}",
        ",",
        '"x":',
        "[1",
        '"closed":true',
        '"items":[',
        payload(),
        " ",
    ]
    for _ in range(10_000):
        payloads.add(payload() + "".join(rng.choices(tokens, k=rng.randint(2, 5))))
    decoded = messages.decode_messages(
        frame([(text,) for text in payloads], "payload string")
    )
    actual = collect_tuples(decoded.select("payload", "status"))
    assert [
        row for row in actual if row[1] != classify_with_python_parser(row[0])
    ] == []


def test_encode_decode_round_trip_is_lossless(frame):
    valid_rows = [
        (2**63 - 1, -(2**63), 0.1 + 0.2, 0),
        (1, 2, 4.0, -5),
        (1, 2, 1e-9, 2**62),
    ]
    ratings = frame(valid_rows + [(1, 2, nan, 3), (None, 2, 4.0, 3)], schemas.RATINGS)
    encoded = messages.encode_messages(ratings)
    assert_same_rows(messages.extract_valid_ratings(encoded), valid_rows, tolerance=0)
    for (text,) in collect_tuples(encoded):
        field_types = {key: type(value) for key, value in json.loads(text).items()}
        assert field_types == {
            "userId": int,
            "movieId": int,
            "rating": float,
            "timestamp": int,
        }


def test_submission_limits_are_configurable(frame):
    df = frame(
        [(20_000, 7.0), (20_000, 7.5), (5, 7.0)], "user_id bigint, rating double"
    )
    valid_df = messages.filter_valid_submissions(
        df, users=(10, 50_000), low=0, high=10, step=1
    )
    assert collect_tuples(valid_df) == [(20_000, 7.0)]


def test_rated_at_floors_to_seconds_and_defaults_to_now(frame):
    events = frame(
        [(epoch_to_datetime(10.999),), (epoch_to_datetime(-0.5),)], "at timestamp"
    )
    assert collect_tuples(messages.with_rated_at(events, F.col("at")).drop("at")) == [
        (10,),
        (-1,),
    ]
    before = int(time.time())
    assert before <= messages.with_rated_at(events).first().rated_at <= time.time()
