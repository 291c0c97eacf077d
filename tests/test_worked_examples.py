"""Query tests on small inputs with hand-computed results. The truncated list is synthetic."""

from math import log2, nan, sqrt

import pytest

from reelwise import schemas
from reelwise.operators.ratings import summarize_user_activity
from reelwise.plans.registry import QUERIES
from tests.awkward_tables import (
    epoch_to_datetime,
    make_message_payload,
    make_list_payload,
    write_tables,
)
from tests.support import assert_same_rows

SECONDS_PER_DAY = 86_400
FIRST_LIST = make_list_payload((3, 4.0), (1, 5.0), (3, 4.5), (99, 1.0))

INPUT_ROWS = {
    "movies": [
        (1, "Alpha", "Action|Drama"),
        (2, "Beta", "Drama"),
        (3, "Gamma", "Live-Action"),
        (4, "Alpha", "Action"),
    ],
    "ratings": [
        (1, 1, 4.0, 10),
        (1, 1, 2.0, 20),
        (2, 2, 5.0, 30),
        (2, 3, 7.0, 40),
        (3, 4, 3.0, 50),
        (3, 99, 1.0, 60),
        (3, 2, nan, 70),
    ],
    "rating_log": [
        (1, 1, 1.0, 1),
        (1, 1, 3.0, 2),
        (1, 2, 4.0, 3),
        (2, 1, 5.0, 4),
        (3, 4, 2.0, 5),
        (4, 3, None, 6),
    ],
    "user_factors": [(1, [1.0, 0.0]), (2, [1.0, 1.0])],
    "movie_factors": [
        (1, [2.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [4.0, 3.0]),
        (5, [0.0, 0.0]),
    ],
    "stored_lists": [
        ("user:1", FIRST_LIST),
        ("user:2", "[]"),
        ("user:3", '[{"movieId": 1'),
        ("session:1", make_list_payload((1, 2.0))),
    ],
    "lookup_requests": [
        (1, epoch_to_datetime(100), 1),
        (2, epoch_to_datetime(SECONDS_PER_DAY + 100), 1),
        (3, epoch_to_datetime(100), 2),
        (4, epoch_to_datetime(100), 7),
        (5, epoch_to_datetime(100), None),
    ],
    "rating_messages": [
        (1, epoch_to_datetime(99), make_message_payload(1, 3, 1.0, 0)),
        (2, epoch_to_datetime(100), make_message_payload(1, 3, 5.0, 0)),
        (
            3,
            epoch_to_datetime(SECONDS_PER_DAY + 99),
            make_message_payload(1, 2, 2.0, 0),
        ),
        (4, epoch_to_datetime(9 * SECONDS_PER_DAY), make_message_payload(1, 1, 4.0, 0)),
        (5, epoch_to_datetime(9 * SECONDS_PER_DAY), make_message_payload(2, 1, 3.0, 0)),
    ],
    "submissions": [
        (1, epoch_to_datetime(0), 1, "Alpha", 4.0),
        (2, epoch_to_datetime(0), 1, "alpha", 4.0),
    ],
}

EXPECTED_ROWS = {
    "audit_ratings": [("ratings", 7, 1, 1, 5, 1, 1), ("rating_log", 6, 1, 1, 4, 0, 0)],
    "audit_stored_lists": [
        ("user:1", True, 4, 3, 1, 1),
        ("user:2", True, 0, 0, 0, 0),
        ("user:3", False, 0, 0, 0, 0),
        ("session:1", True, 1, 1, 0, 0),
    ],
    "recommendation_exposure": [
        (1, 2, 1, 2),
        (2, 0, None, 1),
        (3, 1, 1, 0),
        (4, 0, None, 1),
        (99, 1, 4, 0),
    ],
    "unseen_candidate_counts": [(1, 2, 1, 0), (2, 1, 2, 1), (3, 1, 2, 0)],
    "model_coverage": [
        ("user", 1, 2, True),
        ("user", 2, 1, True),
        ("user", 3, 1, False),
        ("movie", 1, 2, True),
        ("movie", 2, 1, True),
        ("movie", 4, 1, False),
    ],
    # Scored ratings: 3 and 5 for movie 1 (both predicted as 2), and 4 for movie 2 (predicted as 3).
    "rmse_by_genre": [
        ("Action", 2, 4.0, 2.0, sqrt(5)),
        ("Drama", 3, 4.0, 7 / 3, sqrt(11 / 3)),
    ],
    "top_rated_per_genre": [
        ("Action", 1, "Gamma", 7.0, 1),
        ("Action", 2, "Alpha", 3.0, 3),
        ("Drama", 1, "Beta", 5.0, 1),
        ("Drama", 2, "Alpha", 3.0, 2),
        ("Live-Action", 1, "Gamma", 7.0, 1),
    ],
    "genre_ratings_with_live": [
        ("Action", 3, 3.0, 4, 2.75, 20 / 7),
        ("Drama", 3, 11 / 3, 4, 3.25, 24 / 7),
        ("Live-Action", 1, 7.0, 0, None, 7.0),
    ],
    "recommended_movies": [
        ("user:1", 3, "Gamma", "Live-Action", 1, 4.0),
        ("user:1", 1, "Alpha", "Action|Drama", 2, 5.0),
        ("session:1", 1, "Alpha", "Action|Drama", 1, 2.0),
    ],
    "lookup_stored_lists": [
        (1, "user:1", FIRST_LIST, True),
        (2, "user:1", FIRST_LIST, True),
        (3, "user:2", "[]", True),
        (4, "user:7", None, False),
        (5, None, None, False),
    ],
    "resolve_titles": [(1, 1, 1, 4.0)],
    "similar_movies": [
        (1, 1, 3, 0.8),
        (1, 2, 2, 0.6),
        (2, 1, 3, 0.96),
        (2, 2, 1, 0.6),
        (3, 1, 2, 0.96),
        (3, 2, 1, 0.8),
    ],
    # In the holdout period, user 1's relevant item is movie 2, which the model ranks second.
    # User 2's relevant item is their only candidate.
    "backtest_recommendations": [
        ("model", 2, 3, 2, 0.1, 1.0, (1 / log2(3) + 1) / 2),
        ("popular", 2, 3, 2, 0.1, 1.0, 1.0),
    ],
    "recommendation_uptake": [
        (0, 4, 1, 1, 2, 5.0, 2.5),
        (SECONDS_PER_DAY, 1, 1, 1, 0, 4.0, None),
    ],
    "sync_lists_to_client": [
        ("publish", "user:1", [], None),
        ("publish", "user:2", [2], 7.0),
        ("publish", "user:3", [], None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), INPUT_ROWS)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(QUERIES[name](spark, folder), EXPECTED_ROWS[name])


def test_single_user_lookup_preserves_order_and_duplicates(spark, folder):
    expected = [(1, 3, 4.0), (2, 1, 5.0), (3, 3, 4.5), (4, 99, 1.0)]
    assert_same_rows(QUERIES["lookup_one_user"](spark, folder, user=1), expected)


def test_user_activity_counts_rows_and_distinct_movies(frame):
    activity_df = summarize_user_activity(
        frame(INPUT_ROWS["rating_log"], schemas.RATINGS)
    )
    assert_same_rows(
        activity_df, [(1, 3, 2, 3), (2, 1, 1, 4), (3, 1, 1, 5), (4, 1, 1, 6)]
    )
