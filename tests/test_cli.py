"""End-to-end CLI tests that run commands in the order an operator would."""

import json
import shlex
from pathlib import Path

import pytest

from reelwise import cli
from reelwise.plans import reports_sql, streams_sql
from reelwise.plans.registry import QUERIES
from reelwise.session import DEFAULT_SETTINGS
from reelwise.sources.keyed_tables import (
    open_current_ratings,
    open_recommendation_store,
)
from reelwise.sources.logs import rating_log
from reelwise.sources.models import load_model
from reelwise.sources.topics import KafkaTopic
from reelwise.streaming import monitors
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
)


@pytest.fixture
def run(spark, small_tables, tmp_path):
    """Yield a CLI runner that expands ``@name`` to an input table and ``~name`` to a temp path."""

    def expand_path(arg):
        if arg.startswith("@"):
            return f"{small_tables}/{arg[1:]}.parquet"
        return str(tmp_path / arg[1:]) if arg.startswith("~") else arg

    def run_command(command, exit_code=0):
        assert cli.main([expand_path(arg) for arg in shlex.split(command)]) == exit_code

    unset_keys = [key for key in DEFAULT_SETTINGS if spark.conf.get(key, None) is None]
    yield run_command
    for key in unset_keys:
        spark.conf.unset(key)


def test_end_to_end_from_submissions_to_served_recommendations(
    spark, run, tmp_path, capsys
):
    path_args = "--log ~log --model ~model --store ~store"
    run("import-lists --records @stored_lists --store ~store")
    run("backfill --ratings @rating_log --log ~log")
    run("repair --store ~store --log ~log --top 3")
    run("submit --submissions @submissions --movies @movies --topic ~topic")
    run("ingest --topic ~topic --log ~log --quarantine ~bad --checkpoint ~ingest")
    run(f"train {path_args} --rank 4 --iterations 2 --top 3 --send-to ~sent")
    assert json.loads(capsys.readouterr().out)["rmse"] > 0
    assert list((tmp_path / "sent").glob("*.json"))
    run("promote --log ~log --model ~model --rank 2 --iterations 1")
    assert "promoted" in json.loads(capsys.readouterr().out)
    run("tune --log ~log --model ~model --ranks 2 --reg-params 0.1")
    run("refit --log ~log --model ~model --iterations 1")
    run("backfill --ratings @ratings --log ~log")
    original_users_df = load_model(spark, str(tmp_path / "model")).users
    run("fold-in --log ~log --model ~model")
    updated_users_df = load_model(spark, str(tmp_path / "model")).users
    assert original_users_df.exceptAll(updated_users_df).isEmpty()
    assert (
        updated_users_df.select("user_id").distinct().count()
        == updated_users_df.count()
        > original_users_df.count()
    )
    run(f"publish {path_args} --top 3 --recall 0.9")
    run(f"refresh --topic @rating_messages {path_args} --checkpoint ~refresh --top 3")
    run("drop-rated --topic @rating_messages --store ~store --checkpoint ~drop")
    run(
        f"sync --topic @rating_messages {path_args} --checkpoint ~sync --top 3 --send-to ~sent"
    )
    run("lookup 6041 --store ~store")
    run(
        "monitor-model --topic ~topic --model ~model --output ~error --checkpoint ~monitor"
    )
    run(
        "serve --requests @lookup_requests --store ~store --movies @movies "
        "--posters @poster_responses --save ~answers"
    )
    ranks_df = (
        spark.read.parquet(str(tmp_path / "answers")).select("rec_rank").distinct()
    )
    assert set(collect_tuples(ranks_df)) == {(None,), (1,), (2,), (3,)}
    assert "day_start" in capsys.readouterr().out


def test_streamed_ratings_match_batch_merge(spark, run, small_tables, tmp_path):
    run(
        "forward --submissions @submissions --movies @movies --topic ~topic --checkpoint ~forward"
    )
    run("replay --ratings @ratings --topic ~topic")
    run("ingest --topic ~topic --log ~log --quarantine ~bad --checkpoint ~ingest")
    run("track --topic ~topic --current ~streamed --checkpoint ~track")
    run("merge --ratings ~log --current ~merged")
    streamed, merged = (
        open_current_ratings(spark, f"{tmp_path}/{name}")
        for name in ("streamed", "merged")
    )
    assert_same_rows(streamed.read(), merged.read())
    num_forwarded = len(
        connect_duckdb(small_tables).sql(streams_sql.STREAM_SUBMISSIONS_TO_LOG)
    )
    assert (
        rating_log(spark, f"{tmp_path}/log").read().count()
        > merged.read().count()
        > num_forwarded
        > 0
    )


def test_monitors_write_summary_tables(spark, run, small_tables, tmp_path):
    run(
        "monitor activity --topic @rating_messages --output ~figures --checkpoint ~checkpoint"
    )
    totals_df = monitors.read_summary(spark, str(tmp_path / "figures")).drop(
        "rating_sum"
    )
    assert_matches_sql(totals_df, streams_sql.STREAM_OVERVIEW_TOTALS, small_tables)
    run(
        "monitor-top --topic @rating_messages --movies @movies --output ~top --checkpoint ~other"
    )
    top_rated_df = monitors.read_summary(spark, str(tmp_path / "top"))
    assert_matches_sql(top_rated_df, streams_sql.STREAM_TOP_RATED_ACTION, small_tables)


def test_reports_dashboard_and_sql_read_text_files(spark, run, tmp_path, capsys):
    (tmp_path / "movies.dat").write_text("1::Café (1995)::Drama\n", "iso-8859-1")
    (tmp_path / "ratings.dat").write_text("7::1::4::100\n")
    run("reports --movie-file ~movies.dat --rating-file ~ratings.dat --output ~reports")
    assert [Path(path).is_file() for path in capsys.readouterr().out.split()] == [
        True
    ] * 9
    run("dashboard --movies ~movies.dat --ratings ~ratings.dat --output ~dashboard")
    assert "numeric_columns" in capsys.readouterr().out
    run(
        "sql 'SELECT title, release_year FROM merged' --movies ~movies.dat --ratings ~ratings.dat"
    )
    assert "Café (1995)|        1995" in capsys.readouterr().out


def test_every_query_is_listed_with_its_description(run, capsys):
    run("queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and "None" not in descriptions.values()


def test_query_saves_its_result(spark, run, small_tables, tmp_path):
    run(f"query top_genres --tables {small_tables} --save ~result")
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(saved_df, reports_sql.TOP_GENRES, small_tables)


def test_query_accepts_genre_and_limit_where_supported(
    spark, run, small_tables, tmp_path
):
    run(
        f"query top_rated_action --tables {small_tables} --genre Drama --n 3 --save ~result"
    )
    sql = reports_sql.TOP_RATED_ACTION.replace("Action", "Drama").replace(
        "<= 10", "<= 3"
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path / "result")), sql, small_tables)
    with pytest.raises(SystemExit, match="takes no --genre"):
        run(f"query top_genres --tables {small_tables} --genre Drama")


def test_train_reports_error_when_log_is_missing(spark, run, tmp_path, capsys):
    run("train --log ~log --model ~model --store ~store", exit_code=1)
    assert "nothing has been written to" in capsys.readouterr().err
    assert not open_recommendation_store(spark, str(tmp_path / "store")).exists()


def test_open_topic_parses_servers_and_topic_from_kafka_uri(spark):
    assert cli.open_topic(spark, "kafka://a:1,b:2") == KafkaTopic(
        spark, "a:1,b:2", "movie_ratings"
    )
    assert cli.open_topic(spark, "kafka://a:1/other") == KafkaTopic(
        spark, "a:1", "other"
    )
