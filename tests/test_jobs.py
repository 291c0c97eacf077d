"""End-to-end tests for the batch jobs, from input data to persisted output."""

import json

import pytest

from reelwise import schemas
from reelwise.jobs import dashboard, loading, publishing
from reelwise.jobs.reports import run_reports_from_files
from reelwise.plans import catalog_sql, profiles_sql, recommendations_sql, reports_sql
from reelwise.plans.recommendations import copy_recommendation_store
from reelwise.sources.keyed_tables import open_current_ratings
from reelwise.sources.logs import rating_log
from reelwise.sources.models import read_factor_tables
from reelwise.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples

MOVIE_LINES = """1::Harbor Lights (1995)::Action|Comedy
2::Café Noir (Le Café) (1995)::Drama
3::Orbit (1968) Revisited (2001)::Action|Sci-Fi
4::Untitled Project::Drama
5::Harbor Lights (1995)::Action
"""
# The last line is a synthetic malformed record.
RATING_LINES = "\n".join(
    ["1::1::5::100"] * 6
    + ["2::5::2.5::101"] * 4
    + ["3::3::1::102", "3::99::1::103", "x::2::"]
)

DASHBOARD_STATEMENTS = {
    ("overview", "totals"): reports_sql.OVERVIEW_TOTALS,
    ("overview", "first_movies"): profiles_sql.PREVIEW_MOVIES,
    ("genre_popularity", "top_genres"): reports_sql.TOP_GENRES,
    ("movies_per_year", "years"): reports_sql.MOVIES_PER_YEAR,
    ("top_rated_per_genre", "genres"): catalog_sql.GENRE_VOCABULARY,
    ("top_rated_per_genre", "titles"): reports_sql.TOP_RATED_PER_GENRE,
    ("correlation", "matrix"): profiles_sql.CORRELATION_MATRIX,
    ("numeric_columns", "summary"): profiles_sql.NUMERIC_SUMMARY,
    ("numeric_columns", "boxes"): profiles_sql.BOX_STATISTICS,
    ("numeric_columns", "histograms"): profiles_sql.NUMERIC_HISTOGRAMS,
    ("categorical_columns", "all_values"): profiles_sql.CATEGORY_COUNTS,
}


def test_report_job_writes_nine_reports_and_overwrites_on_rerun(spark, tmp_path):
    movies = tmp_path / "movies.dat"
    ratings = tmp_path / "ratings.dat"
    output = tmp_path / "a/b"
    movies.write_text(MOVIE_LINES, "iso-8859-1")
    for lines in ("", RATING_LINES):
        ratings.write_text(lines)
        run_reports_from_files(spark, str(movies), str(ratings), str(output))
    reports = {
        path.stem: json.loads(path.read_text()) for path in output.glob("*.json")
    }
    assert all(
        report["index"] == list(range(len(report["data"])))
        for report in reports.values()
    )
    assert {
        name: (report["columns"], report["data"]) for name, report in reports.items()
    } == {
        "1_total_movies": (["total_movies"], [[5]]),
        "2_total_users": (["total_users"], [[3]]),
        "3_total_ratings": (["total_ratings"], [[13]]),
        "4_genre_popularity": (
            ["genre", "count"],
            [["Action", 3], ["Drama", 2], ["Comedy", 1], ["Sci-Fi", 1]],
        ),
        "5_ratings_distribution": (
            ["rating", "count"],
            [[None, 1], [1.0, 2], [2.5, 4], [5.0, 6]],
        ),
        "6_movies_per_year_top10": (["year", "movie_count"], [[1995, 3], [2001, 1]]),
        "7_top_rated_action_movies": (
            ["title", "avg_rating", "rating_count"],
            [["Harbor Lights (1995)", 4.0, 10]],
        ),
        "8_avg_rating_by_year": (
            ["year", "avg_rating", "rating_count"],
            [[1995, 4.0, 11], [2001, 1.0, 1]],
        ),
        "9_rating_statistics": (
            ["min_rating", "max_rating", "mean_rating", "median_rating", "total_count"],
            [[1.0, 5.0, 3.5, 2.5, 13]],
        ),
    }


@pytest.mark.parametrize("source", ["awkward_tables", "empty_tables"])
def test_dashboard_writes_all_nine_views(spark, request, source, tmp_path):
    folder = request.getfixturevalue(source)
    output = str(tmp_path)
    manifest = dashboard.build_dashboard(
        *read_tables(spark, folder, "movies", "ratings"), output
    )
    assert len({view for view, *_ in collect_tuples(manifest)}) == 9
    for view, dataset, count in collect_tuples(manifest):
        assert dashboard.read_dataset(spark, output, view, dataset).count() == count
    for name, statement in DASHBOARD_STATEMENTS.items():
        assert_matches_sql(
            dashboard.read_dataset(spark, output, *name), statement, folder
        )
    series = dashboard.read_dataset(spark, output, "numeric_columns", "series")
    assert_matches_sql(
        series.select("row_index", "rating"), profiles_sql.RATING_SERIES, folder
    )


def test_merge_ratings_is_idempotent(spark, frame, tmp_path):
    current = open_current_ratings(spark, str(tmp_path))
    loading.merge_ratings(
        frame([(1, 1, 3.0, 10), (1, 2, 3.0, 10)], schemas.RATINGS), current
    )
    log = frame([(1, 1, 3.5, 10), (1, 2, 5.0, 9), (1, 3, 1.0, 1)], schemas.RATINGS)
    latest_ratings = [(1, 1, 3.5, 10), (1, 2, 3.0, 10), (1, 3, 1.0, 1)]
    for outcomes in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        expected = [(*row, outcome) for row, outcome in zip(latest_ratings, outcomes)]
        assert_same_rows(loading.merge_ratings(log, current), expected)


def test_named_backfill_is_idempotent(spark, frame, tmp_path):
    log = rating_log(spark, str(tmp_path))
    for _ in range(2):
        loading.backfill_log(
            frame([(1, 1, 3.0, 1), (1, 2, None, 1)], schemas.RATINGS), log, "2024"
        )
    assert collect_tuples(log.read()) == [(1, 1, 3.0, 1)]


def test_publish_and_repair_are_idempotent(spark, awkward_tables):
    store = copy_recommendation_store(spark, awkward_tables)
    log = read_table(spark, awkward_tables, "rating_log")
    model = read_factor_tables(spark, awkward_tables)
    for job in (
        lambda: publishing.repair_store(store, log),
        lambda: publishing.publish_recommendations(model, log, store),
    ):
        job()
        after_first_run = dict(collect_tuples(store.read()))
        job()
        assert dict(collect_tuples(store.read())) == after_first_run
        assert after_first_run["session:1"] == '{"tab": "charts"}'


def test_serve_reads_from_persisted_store(spark, awkward_tables):
    requests, movies, posters = read_tables(
        spark, awkward_tables, "lookup_requests", "movies", "poster_responses"
    )
    responses = publishing.serve(
        requests, copy_recommendation_store(spark, awkward_tables), movies, posters
    )
    assert_matches_sql(
        responses, recommendations_sql.SERVE_RECOMMENDATIONS, awkward_tables
    )
