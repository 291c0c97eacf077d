"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.sources.tables import TABLE_SCHEMAS

WIDE_USER, WIDE_MOVIE = 2**40 + 1, 2**35
USERS = [*range(1, 13), 6041, 9999, -3, 0, WIDE_USER]
MOVIE_IDS = [*range(1, 22), 99, -8, WIDE_MOVIE]

MOVIES = [
    (1, "Harbor Lights (1995)", "Action|Comedy"),
    (1, "Harbor Lights (1995)", "Action|Comedy"),
    (2, "Café Noir (Le Café) (1995)", "Drama"),
    (2, "Café Noir (1996)", "Drama|Action"),
    (3, "Orbit (1968) Revisited (2001)", "Action|Sci-Fi|Action"),
    (4, "Untitled Project", "Drama|"),
    (5, "Harbor Lights (1995)", "Action"),
    (6, '"Quoted" Tale (1980)', "Children's|Live-Action"),
    (7, "Trailing Space (1980) ", " Comedy|action"),
    (8, " Padded\t (1990-1999)", "Music"),
    (9, "(Leading) Bracket (2010)", "Musical|Shorts (mixed)"),
    (10, None, "Action"),
    (11, "", ""),
    (12, "1234", None),
    (13, "Digits (١٩٩٩)", "C++|.*"),
    (14, "\U0001f3ac Clapper (0001)", "\U0001f3ac|～"),
    (15, "Line Break (2003\n", "Drama"),
    (16, "Long " * 400 + "(2020)", "a|Drama"),
    (50, "Never Rated (1980)", "Western"),
    (None, "No Id (1955)", "Drama"),
    (None, None, None),
    (-8, "Negative (1977)", "Action"),
    (WIDE_MOVIE, "Wide (2024)", "Action|Drama"),
]

BAD_PAYLOADS = [
    None,
    "",
    "not json",
    "{}",
    "[]",
    '{"userId": 1, "movieId": 2, "rating": 4.0, "timest',
    "{'userId': 1, 'movieId': 2, 'rating': 4.0, 'timestamp': 5}",
    '[{"userId": 1, "movieId": 2, "rating": 4.0, "timestamp": 5}]',
    '{"userId": 1, "movieId": 2, "rating": 4.0, "timestamp": 5} and more',
    '{"userId": "1", "movieId": 2, "rating": 4.0, "timestamp": 5}',
    '{"userid": 1, "movieid": 2, "rating": 4.0, "timestamp": 5}',
    '{"userId": 9223372036854775808, "movieId": 2, "rating": 4.0, "timestamp": 5}',
    '{"userId": 1, "movieId": 2, "rating": NaN, "timestamp": 5}',
    '{"userId": 1, "movieId": 2, "rating": "NaN", "timestamp": 5}',
    '{"userId": 1, "movieId": null, "rating": 4.0, "timestamp": 5.5}',
]

POSTER_RESPONSES = [
    (
        "Harbor Lights",
        r'{"Response": "True", "Poster": "https:\/\/posters.example\/1.jpg"}',
    ),
    ("Café Noir", r'{"Response": "True", "Poster": "N\/A"}'),
    ("Orbit", '{"Response": "False", "Poster": "https://posters.example/3.jpg"}'),
    ("Untitled Project", "<html></html>"),
    ("Padded", '{"Poster": "https://posters.example/8.jpg", "Response": "True"}'),
    ("", '{"Response": "True", "Poster": "https://posters.example/blank.jpg"}'),
    ("Wide", '{"Response": true, "Poster": "https://posters.example/wide.jpg"}'),
    ("Negative", '{"Response": "True", "Poster": 17}'),
    ("Digits", '{"Response": "True", "Poster": "https://posters.example/13.jpg"'),
    (
        "trailing space",
        '{"Response": "True", "Poster": "https://posters.example/7.jpg"}',
    ),
    ("1234", None),
]


def make_list_payload(*entries: tuple[int, float]) -> str:
    """Build the JSON payload of a stored list from ``(movie_id, score)`` pairs."""
    return json.dumps(
        [{"movieId": movie_id, "rating": score} for movie_id, score in entries]
    )


def make_message_payload(
    user_id: int, movie_id: int, rating: float, rated_at: int
) -> str:
    """Build the JSON payload of a valid rating message."""
    return json.dumps(
        {
            "userId": user_id,
            "movieId": movie_id,
            "rating": rating,
            "timestamp": rated_at,
        }
    )


def epoch_to_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, timezone.utc)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for every table.

    The ratings are skewed: one user and one movie each account for about a third of them.
    """
    rng = random.Random(7)

    def make_ratings(count: int) -> list[tuple]:
        return [
            (
                6041 if rng.random() < 0.3 else rng.choice(USERS),
                1 if rng.random() < 0.3 else rng.choice(MOVIE_IDS),
                rng.choice([1.0, 2.5, 3.0, 3.25, 4.0, 4.5, 5.0, 10.0, 0.0]),
                rng.choice([-90_000, -1, 0, 100, 100, 86_400, 1_700_000_000]),
            )
            for _ in range(count)
        ]

    def make_vector() -> list[float]:
        return [rng.randrange(-64, 65) / 32 for _ in range(10)]

    invalid_ratings = [(1, 1, value, 2_000_000_000) for value in (None, nan, inf, -inf)]
    invalid_ratings += [(77, 78, nan, 5)]
    incomplete_ratings = [
        (None, 1, 3.0, 5),
        (1, None, 3.0, 5),
        (1, 2, 3.0, None),
        (None,) * 4,
    ]
    payloads = [
        make_message_payload(*rating) for rating in make_ratings(120)
    ] + BAD_PAYLOADS
    payloads += [
        make_message_payload(500, 2, 4, 7),
        make_message_payload(1, 3, 4.5, 3600),
        make_message_payload(1, 3, 4.5, 3599),
    ]
    titles = [title for _, title, _ in MOVIES] + [
        "harbor lights (1995)",
        "Café Noir (1996)",
    ]
    shared_vector = make_vector()
    return {
        "movies": MOVIES,
        "ratings": make_ratings(400) + invalid_ratings + incomplete_ratings * 2,
        "rating_log": make_ratings(300)
        + invalid_ratings
        + [(9999, movie_id, 3.0, 1) for movie_id in MOVIE_IDS],
        "rating_messages": [
            (i, epoch_to_datetime(7200.75 + 1800 * (i % 3)), payload)
            for i, payload in enumerate(payloads)
        ],
        "submissions": [
            (
                i,
                epoch_to_datetime(rng.choice([-0.5, 10.999, 1_800_000_000.25])),
                rng.choice([1, 2, 3, 6041, 6041, 9999, 0, 10_000, None]),
                rng.choice(titles),
                rng.choice([1.0, 3.5, 4.0, 5.0, 5.0, 0.5, 3.25, 5.5, nan, inf, None]),
            )
            for i in range(150)
        ],
        "user_factors": [(user_id, make_vector()) for user_id in USERS[3:] + [700]]
        + [(3, [0.0] * 10)],
        "movie_factors": [
            (movie_id, make_vector() if movie_id % 3 else shared_vector)
            for movie_id in MOVIE_IDS + [800]
            if movie_id != 2
        ],
        "stored_lists": [
            (
                "user:1",
                make_list_payload((6, 5.25), (3, 4), (1, 4), (WIDE_MOVIE, -1.5)),
            ),
            (
                "user:2",
                make_list_payload((2, 3.5), (99, 3.0), (2, 4.5), (10, 1.0), (8, 2.0)),
            ),
            ("user:3", "[]"),
            ("user:4", ""),
            ("user:5", make_list_payload((1, 4.0), (2, 3.0))[:-8]),
            ("user:6", '[{"movieId": 1, "rating": 4.0}, {"movieId": 2}]'),
            ("user:7", '{"movieId": 1, "rating": 4.0}'),
            ("user:8", '[{"movieId": "1", "rating": 4.0}]'),
            ("user:9", make_list_payload((1, 4.0)) + "]"),
            ("user:10", make_list_payload((99, 4.0))),
            ("user:11", '[null, {"movieId": 1, "rating": 4.0}]'),
            (
                "user:6041",
                make_list_payload(*[(m % 60, m % 7 / 2) for m in range(200)]),
            ),
            ("user:06041", make_list_payload((1, 2.0))),
            ("user:-3", make_list_payload((1, 2.0), (50, 1.0))),
            ("user:x", make_list_payload((1, 2.0))),
            ("USER:1", make_list_payload((1, 2.0))),
            (f"user:{WIDE_USER}", make_list_payload((9, 2.0), (1, 1.0))),
            ("session:1", '{"tab": "charts"}'),
        ],
        "lookup_requests": [
            (i, epoch_to_datetime(i), user_id)
            for i, user_id in enumerate(USERS + [None, None, 700, 12345] + [6041] * 9)
        ],
        "poster_responses": POSTER_RESPONSES,
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
