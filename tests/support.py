"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def collect_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _is_close(left, right, tolerance), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str | Path) -> None:
    """Assert that the result's column names, types and rows match DuckDB's output for ``sql``."""
    actual = result.toArrow()
    expected = connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def brute_force_top_k(user_factors, movie_factors, seen_pairs, k):
    """Return (user, rank, movie, score) rows for each user's top ``k`` unseen movies.

    The factor dictionaries map IDs to vectors; ``seen_pairs`` is a set of (user, movie) pairs.
    """
    movie_ids = list(movie_factors)
    movie_matrix = np.array(list(movie_factors.values()), dtype=float)
    rows = []
    for user, vector in user_factors.items():
        scores = (movie_matrix * vector).cumsum(axis=1)[:, -1]
        candidates = [
            (-score, movie)
            for movie, score in zip(movie_ids, scores)
            if (user, movie) not in seen_pairs
        ]
        rows += [
            (user, rank, movie, -neg_score)
            for rank, (neg_score, movie) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows
