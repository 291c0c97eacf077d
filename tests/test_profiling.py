"""Tests for column profiles against pandas and NumPy, and approximations against exact results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.operators import profiling, quantiles
from reelwise.operators.frames import create_local_df
from reelwise.plans import profiles, profiles_sql, reports, reports_sql
from tests.support import assert_same_rows, connect_duckdb, collect_tuples

SCHEMA = "wide bigint, `a.b` double, stars float, constant double, empty double, label string"
NUMERIC_COLUMNS = ["wide", "a.b", "stars", "constant", "empty"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    return [
        (
            int(rng.integers(-(2**50), 2**50)),
            [None, np.nan, np.inf][i % 3] if i % 7 == 0 else float(rng.lognormal(0, 3)),
            None if i % 5 == 0 else float(rng.integers(2, 11) / 2),
            0.1,
            None,
            [None, "", "x", "x"][i % 4],
        )
        for i in range(2002)
    ]


@pytest.fixture
def table(frame, rows):
    return frame(rows, SCHEMA)


@pytest.fixture
def expected(rows):
    numeric_pdf = pd.DataFrame(
        [row[:-1] for row in rows], columns=NUMERIC_COLUMNS, dtype=float
    )
    return numeric_pdf.replace(np.inf, np.nan)


def nan_to_none(values):
    return [None if np.isnan(value) else float(value) for value in values]


def test_columns_are_classified_by_data_type(table):
    assert profiling.classify_columns(table) == (NUMERIC_COLUMNS, ["label"])
    kinds = {
        name: rest
        for name, *rest in collect_tuples(profiling.summarize_column_kinds(table))
    }
    assert kinds["a.b"] == ["numeric", 1716, 286]
    assert kinds["empty"] == ["numeric", 0, 2002]
    assert kinds["label"] == ["categorical", 1501, 501]


def test_summary_matches_pandas(table, expected):
    summary = expected.describe()
    assert_same_rows(
        profiling.describe_numeric(table),
        [(name, *nan_to_none(summary[name])) for name in NUMERIC_COLUMNS],
    )


def test_correlations_match_pandas(table, expected):
    matrix = expected.corr()
    assert_same_rows(
        profiling.correlation_matrix(table),
        [
            (
                a,
                b,
                (expected[a].notna() & expected[b].notna()).sum(),
                *nan_to_none([matrix[a][b]]),
            )
            for a in NUMERIC_COLUMNS
            for b in NUMERIC_COLUMNS
        ],
    )


@pytest.mark.parametrize("bins", [7, 20])
def test_histograms_match_numpy(table, expected, bins):
    expected_bins = []
    for name in NUMERIC_COLUMNS[:-1]:
        counts, edges = np.histogram(expected[name].dropna(), bins)
        expected_bins += [
            (name, i + 1, edges[i], edges[i + 1], counts[i]) for i in range(bins)
        ]
    assert_same_rows(profiling.NumericProfile(table).histograms(bins), expected_bins)


def test_values_on_iqr_fences_are_not_outliers(frame):
    df = frame(
        [(x,) for x in (-1.5, -1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 9.0)], "x double"
    )
    assert collect_tuples(profiling.NumericProfile(df).boxes()) == [
        ("x", 2.0, 3.0, 4.0, -1.0, 7.0, 2)
    ]


def test_frequency_weights_match_repeated_rows(frame):
    values = [(3.5, 4), (-2.0, 1), (None, 3), (40.0, 2), (4.0, 7), (np.nan, 2)]
    weighted = frame(values, "x double, n bigint")
    repeated = frame([(x,) for x, n in values for _ in range(n)], "x double")
    actual = profiling.NumericProfile(weighted, weight="n")
    reference = profiling.NumericProfile(repeated)
    for method in ("summary", "boxes", "histograms"):
        assert_same_rows(getattr(actual, method)(), getattr(reference, method)())
    assert_same_rows(
        profiling.summarize_column_kinds(weighted, "n"),
        profiling.summarize_column_kinds(repeated),
    )


def test_value_counts_exclude_nulls_and_include_empty_strings(table):
    counts = profiling.value_counts(table)
    assert_same_rows(counts, [("label", "x", 1000), ("label", "", 501)])
    assert collect_tuples(profiling.top_values(counts, 1)) == [("label", 1, "x", 1000)]


def test_numeric_series_returns_all_values_in_order(table, expected):
    series = profiling.numeric_series(table, ["a.b"], order_by=["wide"])
    assert_same_rows(
        series, list(enumerate(nan_to_none(expected.sort_values("wide")["a.b"])))
    )


def test_profiling_raises_without_columns_of_required_type(table):
    with pytest.raises(ValueError, match="numeric"):
        profiling.describe_numeric(table.select("label"))
    with pytest.raises(ValueError, match="categorical"):
        profiling.value_counts(table.select("wide"))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), max_size=6))
def test_order_statistics_are_exact_for_finite_doubles(spark, values):
    values = values + [-1.7e308, 0.0, 5e-324, 5e-324, 1.7e308]
    df = create_local_df(spark, [(value,) for value in values], "x double")
    targets = [("x", position) for position in range(len(values))]
    actual = quantiles.order_statistics(
        df, quantiles.compute_column_stats(df, ["x"]), targets, slots=4
    )
    assert [actual[target] for target in targets] == sorted(values)


@pytest.fixture(params=["tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantile(sorted_values, value, probability, tolerance):
    first = np.searchsorted(sorted_values, value) + 1
    last = np.searchsorted(sorted_values, value, "right")
    tolerance = tolerance * len(sorted_values) + 1
    assert (
        first <= last
        and first - tolerance <= probability * len(sorted_values) <= last + tolerance
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, folder):
    values = (
        connect_duckdb(folder)
        .sql(profiles_sql.NUMERIC_VALUES)
        .df()
        .groupby("column_name")["x"]
    )
    estimates = collect_tuples(profiles.approx_numeric_quartiles(spark, folder))
    assert len(estimates) == 5
    for name, count, *quartiles in estimates:
        sorted_values = np.sort(values.get_group(name))
        assert count == len(sorted_values)
        for probability, quartile in zip(profiling.QUARTILES, quartiles):
            assert_approx_quantile(sorted_values, quartile, probability, 0.001)


def test_approx_users_per_genre_are_within_five_percent(spark, folder):
    approx = sorted(collect_tuples(reports.approx_users_per_genre(spark, folder)))
    exact = sorted(
        connect_duckdb(folder).sql(reports_sql.EXACT_USERS_PER_GENRE).fetchall()
    )
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert [row[2] for row in approx] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )
