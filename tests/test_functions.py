"""Table-driven tests for column expressions. The malformed JSON is synthetic test data."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from reelwise.functions import numbers, payloads, titles


@pytest.fixture
def check(frame):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = frame([(value,) for value in cases], f"value {data_type}")
        actual = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_year_from_suffix(check):
    check(
        titles.year_from_suffix,
        {
            "A (1999)": 1999,
            "A (1990-1999)": 1999,
            "A (1980) Retold (1999)": 1999,
            "2001!": 2001,
            "A (2003\n": 2003,
            "A (1999) ": None,
            "A (-999)": None,
            "A ( 999)": None,
            "A (١٩٩٩)": None,
            "1999": None,
            None: None,
        },
    )


def test_year_from_pattern(check):
    check(
        titles.year_from_pattern,
        {
            "A (1980) B (1999)": 1980,
            "A (1999) x": 1999,
            "A (1990-1999)": None,
            "(19999)": None,
        },
    )


def test_search_key_trims_unicode_whitespace(check):
    check(
        titles.title_search_key,
        {
            "Café Noir (Le Café) (1995)": "Café Noir",
            " \t A \n B　 (1999)": "A \n B",
            "x": "x",
            "(Leading) Bracket": "",
            " ": "",
            "A" + " " * 50_000 + "B ": "A" + " " * 50_000 + "B",
            None: None,
        },
    )


def test_genres_match_as_substring_or_as_regex(check):
    check(
        lambda g: titles.has_genre(g, "C++"),
        {"Drama|C++": True, "CC": False, None: None},
    )
    check(
        lambda g: titles.has_genre(g, "^Act", "regex"),
        {"Action": True, "Live-Action": False},
    )
    with pytest.raises(ValueError, match="substring"):
        titles.has_genre(F.col("genres"), "Action", "exact")


def test_rating_scale_accepts_only_half_star_steps_in_range(check):
    valid_cases = dict.fromkeys([1.0, 1.5, 5.0], True)
    invalid_cases = dict.fromkeys(
        [0.5, 5.5, 3.25, 3.0000000000000004, nan, inf, None], False
    )
    check(numbers.on_scale, valid_cases | invalid_cases, "double")


def test_is_finite_is_never_null(check):
    check(
        numbers.is_finite,
        {1e308: True} | dict.fromkeys([nan, inf, -inf, None], False),
        "double",
    )


def test_numbers_are_parsed_strictly(check):
    check(
        numbers.parse_integer,
        {"12": 12, "-007": -7, "9223372036854775807": 2**63 - 1}
        | dict.fromkeys(
            ["9223372036854775808", "12.0", " 12", "12\x85", "1e3", "0x1", "12L"]
        ),
    )
    check(
        numbers.parse_decimal,
        {"4": 4.0, "4.50": 4.5, "-.5": -0.5}
        | dict.fromkeys(["3,5", "NaN", "Infinity", "1e999", "4d", "4 ", "0x1p2", "."]),
    )


def test_period_start_floors_negative_timestamps(check):
    check(
        lambda t: numbers.period_start(t, 60),
        {0: 0, 119: 60, -1: -60, -(2**63): None},
        "bigint",
    )


def test_parse_json_requires_single_value_matching_schema(check):
    check(
        lambda text: payloads.parse_json(text, "array<bigint>"),
        {"[1, 2]": [1, 2], " [ ]\n": []}
        | dict.fromkeys(
            ["[1] x", "[1]]", "[1],[2]", "[1]]}", "[1,]", '[1, "2"]', "1", "", None]
        ),
    )


def test_json_injection_cannot_escape_envelope(check):
    check(payloads.list_entries, {'[{"movieId":3,"rating":5.0}]],"x":[1': None})
    check(payloads.poster_url, {'{"Response":"True","Poster":"a.jpg"}],"x":[1': None})
    check(
        payloads.poster_url, {'{"Ratings":[],"Response":"True","Poster":"],a"}': "],a"}
    )


def test_user_id_is_parsed_only_from_canonical_keys(check):
    check(
        payloads.key_owner,
        {"user:7": 7, "user:-7": -7}
        | dict.fromkeys(
            ["user:07", "user: 7", "user:+7", "USER:7", "user:", "item:7", ""]
        ),
    )


def test_poster_url_requires_successful_response_with_string_poster(check):
    check(
        payloads.poster_url,
        {
            r'{"Response": "True", "Poster": "a\/b.jpg"}': "a/b.jpg",
            '{"Response": "True", "Poster": "17"}': "17",
            '{"Response": "True", "Poster": 17}': None,
            '{"Response": "True", "Poster": "N/A"}': None,
            '{"Response": true, "Poster": "a.jpg"}': None,
            '[{"Response": "True", "Poster": "a.jpg"}]': None,
            '{"Response": "True"}': None,
        },
    )
