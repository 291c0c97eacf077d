"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelwise import schemas
from reelwise.jobs.publishing import publish_recommendations
from reelwise.operators import lists
from reelwise.plans import streams_sql
from reelwise.plans.recommendations import copy_recommendation_store
from reelwise.sources.key_value import read_recorded_writes, recording_connector
from reelwise.sources.keyed_tables import (
    KeyedTable,
    open_current_ratings,
    open_recommendation_store,
)
from reelwise.sources.logs import AppendTable, quarantine, rating_log
from reelwise.sources.models import read_factor_tables
from reelwise.sources.tables import read_table, table_path
from reelwise.sources.topics import FolderTopic
from reelwise.streaming import ingest, monitors
from reelwise.streaming.lists import drop_rated_from_lists, refresh_lists
from reelwise.streaming.model_error import daily_model_error, track_model_error
from tests.awkward_tables import make_message_payload, make_list_payload
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_tuples,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(
        spark, str(tmp_path / "topic"), {"maxFilesPerTrigger": 1}
    ).create()


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def log(spark, tmp_path):
    return rating_log(spark, str(tmp_path / "log"))


@pytest.fixture
def rejected(spark, tmp_path):
    return quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def run_with_mishaps(awkward_tables, topic, monkeypatch):
    """Run a job on a table split into three files, with a stop, a crash and a no-data restart.

    The crash is injected after a micro-batch is written but before it is committed to the
    checkpoint, so recovery must replay a batch that is already in the sink.
    """

    def inject_crash_after(sink_class, method_name):
        original_write = getattr(sink_class, method_name)

        def write_then_crash(*args):
            original_write(*args)
            raise OSError("crashed")

        monkeypatch.setattr(sink_class, method_name, write_then_crash)

    def run(
        start_query,
        crash_point=(KeyedTable, "upsert"),
        table_name="rating_messages",
        input_dir=topic.path,
    ):
        source_table = pq.read_table(table_path(awkward_tables, table_name))

        def write_input_file(index):
            pq.write_table(source_table[index::3], Path(input_dir, f"{index}.parquet"))

        write_input_file(0)
        start_query().awaitTermination()
        write_input_file(1)
        write_input_file(2)
        inject_crash_after(*crash_point)
        with pytest.raises(StreamingQueryException, match="crashed"):
            start_query().awaitTermination()
        monkeypatch.undo()
        for _ in range(2):
            start_query().awaitTermination()

    return run


def test_ingest_logs_or_quarantines_each_message_exactly_once(
    run_with_mishaps, awkward_tables, topic, log, rejected, checkpoint
):
    run_with_mishaps(
        lambda: ingest.ingest_ratings(topic, log, rejected, checkpoint),
        (AppendTable, "append"),
    )
    assert_matches_sql(log.read(), streams_sql.INGEST_JOB, awkward_tables)
    quarantined_df = rejected.read().select("reason", "payload")
    assert_matches_sql(quarantined_df, streams_sql.QUARANTINED_MESSAGES, awkward_tables)


def test_ingest_fails_on_write_error_without_data_loss(
    spark, frame, topic, log, rejected, checkpoint, tmp_path
):
    topic.publish(
        frame(
            [(make_message_payload(1, 2, 3.0, 4),), (None,)], "payload string"
        ).coalesce(1)
    )
    (tmp_path / "file").touch()
    unwritable_log = rating_log(spark, str(tmp_path / "file" / "log"))
    with pytest.raises(StreamingQueryException):
        ingest.ingest_ratings(
            topic, unwritable_log, rejected, checkpoint
        ).awaitTermination()
    ingest.ingest_ratings(topic, log, rejected, checkpoint).awaitTermination()
    assert (collect_tuples(log.read()), rejected.read().count()) == (
        [(1, 2, 3.0, 4)],
        1,
    )


def test_concurrent_streams_and_batch_jobs_append_to_same_log(
    frame, topic, log, rejected, checkpoint
):
    log.append(frame([(9, 9, 5.0, 9)], schemas.RATINGS))
    queries = [
        ingest.ingest_ratings(
            topic, log, rejected, f"{checkpoint}/{name}", "100 milliseconds"
        )
        for name in "ab"
    ]
    try:
        topic.publish(frame([(make_message_payload(1, 2, 3.0, 4),)], "payload string"))
        for query in queries:
            query.processAllAvailable()
            assert query.isActive
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(log.read(), [(9, 9, 5.0, 9), (1, 2, 3.0, 4), (1, 2, 3.0, 4)])


def test_submissions_are_logged_exactly_once(
    spark, run_with_mishaps, awkward_tables, topic, log, rejected, checkpoint, tmp_path
):
    submissions = AppendTable(spark, str(tmp_path / "form"), schemas.SUBMISSIONS)
    Path(submissions.path).mkdir()
    movies_df = read_table(spark, awkward_tables, "movies")
    run_with_mishaps(
        lambda: ingest.forward_submissions(
            submissions.read_stream(), movies_df, topic, f"{checkpoint}/form"
        ),
        (AppendTable, "append"),
        "submissions",
        submissions.path,
    )
    ingest.ingest_ratings(
        topic, log, rejected, f"{checkpoint}/ingest"
    ).awaitTermination()
    assert_matches_sql(
        log.read(), streams_sql.STREAM_SUBMISSIONS_TO_LOG, awkward_tables
    )


def test_current_ratings_match_batch(
    spark, run_with_mishaps, awkward_tables, topic, checkpoint, tmp_path
):
    table = open_current_ratings(spark, str(tmp_path / "current"))
    run_with_mishaps(lambda: ingest.track_current_ratings(topic, table, checkpoint))
    assert_matches_sql(table.read(), streams_sql.STREAM_LATEST_RATINGS, awkward_tables)


@pytest.fixture
def monitored(spark, run_with_mishaps, topic, checkpoint, tmp_path):
    def run(monitor):
        path = str(tmp_path / "figures")
        run_with_mishaps(lambda: monitor.start(topic, path, checkpoint))
        if monitor.summarize:
            return monitors.read_summary(spark, path)
        return monitor.table(spark, path).read()

    return run


def test_ingest_health_matches_batch(monitored, awkward_tables):
    hourly_health_df = monitored(monitors.INGEST_HEALTH)
    assert_matches_sql(
        hourly_health_df, streams_sql.STREAM_INGEST_HEALTH, awkward_tables
    )


def test_rating_distribution_matches_batch(monitored, awkward_tables):
    distribution_df = monitored(monitors.RATING_VALUES)
    assert_matches_sql(
        distribution_df, streams_sql.STREAM_RATINGS_DISTRIBUTION, awkward_tables
    )


def test_overview_totals_match_batch(monitored, awkward_tables):
    totals_df = monitored(monitors.ACTIVITY).drop("rating_sum")
    assert_matches_sql(totals_df, streams_sql.STREAM_OVERVIEW_TOTALS, awkward_tables)


def test_top_rated_matches_batch(spark, monitored, awkward_tables):
    movies_df = read_table(spark, awkward_tables, "movies")
    top_rated_df = monitored(monitors.build_top_rated_monitor(movies_df))
    assert_matches_sql(
        top_rated_df, streams_sql.STREAM_TOP_RATED_ACTION, awkward_tables
    )


def test_top_rated_and_totals_are_written_while_streams_run(
    spark, frame, topic, tmp_path
):
    movies_df = frame([(1, "One", "Action"), (2, "Two", "Action")], schemas.MOVIES)
    monitors_by_name = {
        "top": monitors.build_top_rated_monitor(movies_df),
        "totals": monitors.ACTIVITY,
    }
    original_conf = spark.conf.getAll
    queries = [
        monitor.start(
            topic, f"{tmp_path}/{name}", f"{tmp_path}/{name}-position", "1 second"
        )
        for name, monitor in monitors_by_name.items()
    ]

    def publish_and_read_summaries(movie_id, rating):
        payloads = [
            (make_message_payload(user_id, movie_id, rating, 0),)
            for user_id in range(10)
        ]
        topic.publish(frame(payloads, "payload string").coalesce(1))
        for query in queries:
            query.processAllAvailable()
        return [
            collect_tuples(monitors.read_summary(spark, f"{tmp_path}/{name}"))
            for name in monitors_by_name
        ]

    try:
        assert publish_and_read_summaries(1, 3.0) == [
            [(1, "One", 3.0, 10)],
            [(10, 10, 1, 3.0, 3.0, 3.0, 30.0)],
        ]
        top_rated, totals = publish_and_read_summaries(2, 5.0)
        assert top_rated == [(1, "Two", 5.0, 10), (2, "One", 3.0, 10)]
        assert totals == [(20, 10, 2, 3.0, 5.0, 4.0, 80.0)]
        assert (
            "rocksdb" in str(queries[1].recentProgress)
            and spark.conf.getAll == original_conf
        )
    finally:
        for query in queries:
            query.stop()


def test_model_error_matches_batch(
    spark, run_with_mishaps, awkward_tables, topic, checkpoint, tmp_path
):
    model = read_factor_tables(spark, awkward_tables)
    path = str(tmp_path / "errors")
    run_with_mishaps(lambda: track_model_error(topic, model, path, checkpoint))
    daily_error_df = daily_model_error(spark, path)
    assert_matches_sql(daily_error_df, streams_sql.STREAM_MODEL_ERROR, awkward_tables)


def test_rated_movies_are_removed_from_lists(
    spark, run_with_mishaps, awkward_tables, topic, checkpoint
):
    store = copy_recommendation_store(spark, awkward_tables)
    run_with_mishaps(lambda: drop_rated_from_lists(topic, store, checkpoint))
    entries_df = lists.explode_lists(store.read())
    assert_matches_sql(
        entries_df, streams_sql.STREAM_DROP_RATED_FROM_LISTS, awkward_tables
    )


def test_emptied_lists_are_kept_and_malformed_lists_are_unchanged(
    spark, frame, topic, tmp_path
):
    store = open_recommendation_store(spark, str(tmp_path / "store"))
    # The truncated payload is synthetic test data.
    truncated_payload = make_list_payload((7, 4.0))[:-1]
    store.replace(
        frame(
            [("user:1", make_list_payload((7, 4.0))), ("user:2", truncated_payload)],
            store.schema,
        )
    )
    topic.publish(
        frame(
            [(make_message_payload(user_id, 7, 3.0, 0),) for user_id in (1, 2, 3)],
            "payload string",
        )
    )
    drop_rated_from_lists(topic, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert_same_rows(store.read(), [("user:1", "[]"), ("user:2", truncated_payload)])


def test_refreshed_lists_match_batch(
    spark, run_with_mishaps, awkward_tables, topic, checkpoint, tmp_path
):
    store = open_recommendation_store(spark, str(tmp_path / "store"))
    model = read_factor_tables(spark, awkward_tables)
    prior_ratings_df = read_table(spark, awkward_tables, "rating_log")
    run_with_mishaps(
        lambda: refresh_lists(topic, model, prior_ratings_df, store, checkpoint)
    )
    entries_df = lists.explode_user_entries(store.read())
    assert_matches_sql(
        entries_df, streams_sql.STREAM_REFRESH_RECOMMENDATIONS, awkward_tables
    )


def test_single_user_refresh_reads_one_bucket_and_exports_one_list(
    spark, frame, tables, topic, checkpoint, tmp_path, computed
):
    store = open_recommendation_store(spark, str(tmp_path / "store"))
    writes_dir = str(tmp_path / "inbox")
    model = read_factor_tables(spark, tables)
    prior_ratings_df = read_table(spark, tables, "rating_log")
    user_id = model.users.first().user_id
    topic.publish(
        frame([(make_message_payload(user_id, 1, 3.0, 0),)], "payload string").coalesce(
            1
        )
    )
    connect = recording_connector(writes_dir)
    refresh_lists(
        topic, model, prior_ratings_df, store, checkpoint, connect=connect
    ).awaitTermination()
    (search_df,) = [df for df in computed if "MapInArrow" in physical_plan(df)]
    # Expect one file of prior ratings and one file of user factors.
    assert sum("/part=" in path for path in search_df.inputFiles()) == 2
    assert not any(tables in path for path in search_df.inputFiles())
    assert [
        row.store_key for row in read_recorded_writes(spark, writes_dir).collect()
    ] == [f"user:{user_id}"]


def test_client_sync_is_incremental_and_loses_no_updates(
    spark, run_with_mishaps, awkward_tables, topic, checkpoint, tmp_path
):
    def fail_to_connect():
        raise ConnectionError("unreachable")

    store = copy_recommendation_store(spark, awkward_tables)
    writes_dir = str(tmp_path / "inbox")
    initial_client_state = dict(collect_tuples(store.read()))
    connect = recording_connector(writes_dir)
    model = read_factor_tables(spark, awkward_tables)
    log_df = read_table(spark, awkward_tables, "rating_log")
    with pytest.raises(Exception, match="unreachable"):
        publish_recommendations(model, log_df, store, connect=fail_to_connect)
    for _ in range(2):
        publish_recommendations(model, log_df, store, connect=connect)
    published_keys = [
        row.store_key for row in read_recorded_writes(spark, writes_dir).collect()
    ]
    assert (
        len(published_keys) == len(set(published_keys))
        and "session:1" not in published_keys
    )

    run_with_mishaps(
        lambda: drop_rated_from_lists(topic, store, checkpoint, connect=connect)
    )
    client_writes = collect_tuples(
        read_recorded_writes(spark, writes_dir)
        .orderBy("received_at")
        .drop("received_at")
    )
    assert len(client_writes) > len(published_keys)
    assert initial_client_state | dict(client_writes) == dict(
        collect_tuples(store.read())
    )
