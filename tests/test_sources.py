"""Tests for readers and writers. The malformed lines are synthetic test data."""

import json
import sys
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelwise import files, schemas, scratch
from reelwise.sources.key_value import export_lists, redis_connector
from reelwise.sources.keyed_tables import (
    KeyedTable,
    open_current_ratings,
    open_recommendation_store,
)
from reelwise.sources.logs import WriteId, rating_log
from reelwise.sources.report_files import read_report_cells, write_report
from reelwise.sources.text_files import read_movies, read_ratings
from reelwise.sources.topics import KafkaTopic
from reelwise.sources.versions import list_versions
from tests.awkward_tables import epoch_to_datetime
from tests.support import assert_same_rows, physical_plan, collect_tuples


def with_failing_column(df, column_name):
    """Return ``df`` with ``column_name`` set to raise an error when evaluated on the executors."""
    failing_col = F.when(F.spark_partition_id() < 0, F.col(column_name)).otherwise(
        F.raise_error("broken")
    )
    return df.repartition(2).withColumn(column_name, failing_col)


def test_read_movies_preserves_accents_quotes_and_malformed_lines(spark, tmp_path):
    expected_by_line = {
        "1::Café Noir (1995)::Drama": (1, "Café Noir (1995)", "Drama"),
        '2::"Quoted, Tale: II::A|B::surplus': (2, '"Quoted, Tale: II', "A|B"),
        "3:::Colon ::\x85ÿ": (3, ":Colon ", "\x85ÿ"),
        "4::Ã©": (4, "Ã©", None),
        "m5::::Drama": (None, None, "Drama"),
        "\t": (None, None, None),
    }
    (tmp_path / "movies.dat").write_bytes(
        "\r\n".join(["", "  ", *expected_by_line]).encode("iso-8859-1")
    )
    assert collect_tuples(read_movies(spark, str(tmp_path / "movies.dat"))) == list(
        expected_by_line.values()
    )


def test_read_ratings_nulls_only_unparseable_fields(spark, tmp_path):
    expected_by_line = {
        "1::2::4.50::100": (1, 2, 4.5, 100),
        "1::2.0::4::100::web": (1, None, 4.0, 100),
        " 1::2::3,5": (None, 2, None, None),
        "1,2,3,4": (None, None, None, None),
    }
    (tmp_path / "ratings.dat").write_text("\n".join(expected_by_line))
    path = str(tmp_path / "ratings.dat")
    assert collect_tuples(read_ratings(spark, path)) == list(expected_by_line.values())
    assert collect_tuples(read_ratings(spark, path, separator=","))[-1] == (
        1,
        2,
        3.0,
        4,
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_log_append_is_idempotent_per_write_id(spark, frame, tmp_path, file_format):
    log = rating_log(spark, str(tmp_path / "log"), file_format)
    ratings_df = frame([(1, 2, 3.0, 4)], schemas.RATINGS)
    with pytest.raises(files.MissingTableError, match="nothing has been written"):
        log.read()
    for write_id in (None, None, WriteId("a", 0), WriteId("a", 0), WriteId("b", 0)):
        log.append(ratings_df, write_id)
    assert collect_tuples(log.read()) == [(1, 2, 3.0, 4)] * 4


def test_log_appends_to_existing_parquet_directory(spark, frame, tmp_path):
    frame([(1, 2, 3.0, 4)], schemas.RATINGS).write.parquet(str(tmp_path / "log"))
    log = rating_log(spark, str(tmp_path / "log"))
    log.append(
        frame([(8, 7.0, 6, 5)], "rated_at int, rating float, movie_id int, user_id int")
    )
    assert_same_rows(log.read(), [(1, 2, 3.0, 4), (5, 6, 7.0, 8)])


def test_failed_writes_preserve_data_and_clean_up_staging(spark, frame, tmp_path):
    ratings_df = frame([(1, 2, 3.0, 4)], schemas.RATINGS)
    log = rating_log(spark, f"{tmp_path}/log")
    table = open_current_ratings(spark, f"{tmp_path}/current")
    log.append(ratings_df)
    table.replace(ratings_df)
    for write in (log.append, table.replace, table.upsert):
        with pytest.raises(Exception, match="broken"):
            write(with_failing_column(ratings_df, "rating"))
    assert (
        collect_tuples(log.read())
        == collect_tuples(table.read())
        == collect_tuples(ratings_df)
    )
    assert not list(tmp_path.rglob("_staging*"))


def test_staged_folder_does_not_overwrite_concurrent_commit(spark, tmp_path):
    with pytest.raises(OSError, match="could not commit"):
        with files.staged_folder(spark, str(tmp_path / "target")) as staging_dir:
            Path(staging_dir).mkdir()
            (tmp_path / "target" / "theirs").mkdir(parents=True)
    assert [path.name for path in tmp_path.rglob("*")] == ["target", "theirs"]


def test_upserts_update_insert_and_survive_compaction(spark, frame, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ("key",), max_upserts=3
    )
    expected = {}
    for step, value in enumerate(["z", "y", None, "w", "v"]):
        changes = {0: value, step + 1: value}
        table.upsert(frame(changes.items(), table.schema))
        expected |= changes
        assert dict(collect_tuples(table.read())) == expected
    assert list_versions(spark, f"{table.path}/version=1/upserts") == [1, 2]
    lookup_keys_df = frame([(0,), (0,), (2,), (99,)], "key int")
    assert_same_rows(table.read(only=lookup_keys_df), [(0, "v"), (2, "y")])


def test_small_upserts_do_not_rewrite_snapshot_and_empty_upserts_are_noops(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ("id",))
    table.replace(spark.range(1000))
    assert not table.upsert(spark.range(0))
    assert not list(tmp_path.glob("*/upserts/*/*"))
    for offset in range(65):
        assert table.upsert(spark.range(990 + offset, 992 + offset, numPartitions=1))
    assert list_versions(spark, table.path) == [1]
    assert sum("/upserts/" in path for path in table.read().inputFiles()) < 10
    assert_same_rows(table.read(), spark.range(1056))


def test_point_lookup_prunes_to_one_bucket(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ("id",))
    table.replace(spark.range(10_000).withColumn("value", F.lit("old")))
    table.upsert(frame([(7, "new")], table.schema))
    for key, expected in [(7, [(7, "new")]), (8, [(8, "old")]), (-1, [])]:
        result_df = table.read(only=frame([(key,)], "id int"))
        assert collect_tuples(result_df) == expected
        assert sum("/snapshot/" in path for path in result_df.inputFiles()) == 1
        assert "EqualTo(bucket," in physical_plan(result_df)


def test_upserts_larger_than_snapshot_trigger_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ("id",), slack_bytes=0)
    table.replace(spark.range(10_000, numPartitions=1))
    for row_count, expected_snapshots in [(10, 1), (20_000, 1), (20_001, 2)]:
        table.upsert(spark.range(row_count, numPartitions=1))
        assert len(list_versions(spark, table.path)) == expected_snapshots
    outcome_counts_df = table.read_outcomes().groupBy("outcome").count()
    assert_same_rows(outcome_counts_df, [("updated", 20_000), ("inserted", 1)])


def test_snapshot_is_isolated_from_later_writes(spark, frame, tmp_path):
    store = open_recommendation_store(spark, str(tmp_path))
    store.replace(frame([("a", "1")], store.schema))
    snapshot_df = store.read()
    store.upsert(frame([("a", "2")], store.schema))
    store.replace(frame([("b", "3")], store.schema))
    assert (collect_tuples(snapshot_df), collect_tuples(store.read())) == (
        [("a", "1")],
        [("b", "3")],
    )


def test_current_ratings_keep_latest_regardless_of_write_order(spark, frame, tmp_path):
    table = open_current_ratings(spark, str(tmp_path))
    for row in [(1, 1, 2.0, 200), (1, 1, 3.0, 200), (1, 1, 5.0, 100), (1, 1, 2.0, 200)]:
        table.upsert(frame([row], schemas.RATINGS))
    assert collect_tuples(table.read()) == [(1, 1, 3.0, 200)]


@pytest.mark.parametrize("count", [0, 3, 25_000])
def test_split_report_preserves_order_and_loads_in_pandas(spark, tmp_path, count):
    path = tmp_path / "new" / "report.json"
    write_report(spark.range(5), str(path))
    report_df = spark.range(count).select("id", (F.col("id") / 3).alias("third"))
    write_report(report_df.orderBy(F.desc("id")), str(path))
    assert json.loads(path.read_text()) == {
        "columns": ["id", "third"],
        "index": list(range(count)),
        "data": [[i, i / 3] for i in reversed(range(count))],
    }
    assert pd.read_json(path, orient="split").shape == (count, 2)


def test_report_cells_distinguish_strings_from_numbers(spark, frame, tmp_path):
    report_df = frame([("1984", 2), (None, None)], "title string, n int")
    write_report(report_df, str(tmp_path / "r.json"))
    with pytest.raises(Exception, match="broken"):
        write_report(with_failing_column(report_df, "n"), str(tmp_path / "r.json"))
    assert collect_tuples(read_report_cells(spark, str(tmp_path))) == [
        ("r", 0, "title", "1984", None),
        ("r", 0, "n", None, 2.0),
        ("r", 1, "title", None, None),
        ("r", 1, "n", None, None),
    ]


def test_mid_write_failure_preserves_existing_report(spark, tmp_path, monkeypatch):
    path = tmp_path / "report.json"
    write_report(spark.range(3), str(path))
    original_text = path.read_text()
    fail_on_last_row = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("broken")
    )
    with pytest.raises(Exception, match="broken"):
        write_report(
            spark.range(100, numPartitions=4).select(fail_on_last_row), str(path)
        )
    monkeypatch.delattr(files.FileWriter, "copy")
    with pytest.raises(AttributeError):
        write_report(spark.range(100), str(path))
    assert path.read_text() == original_text
    assert not list(tmp_path.glob("_staging*"))


def test_json_lines_report_round_trips(spark, frame, tmp_path):
    report_df = frame([("é", 0.1), (None, None)], "title string, mean double")
    write_report(report_df, str(tmp_path / "lines"), layout="lines")
    assert_same_rows(
        spark.read.json(str(tmp_path / "lines"), report_df.schema), report_df
    )
    with pytest.raises(ValueError, match="layout"):
        write_report(report_df, str(tmp_path / "other"), layout="table")


def test_export_lists_writes_full_values_in_batches(frame, tmp_path):
    call_log_path = tmp_path / "calls"

    def connect():
        def mset(mapping):
            with call_log_path.open("a") as file:
                file.write(json.dumps(mapping) + "\n")

        return SimpleNamespace(mset=mset, close=lambda: None)

    records = {f"user:{user_id}": "[]" for user_id in range(5)}
    export_lists(
        frame(records.items(), schemas.STORED_LISTS).coalesce(1),
        connect,
        keys_per_call=2,
    )
    batches = [json.loads(line) for line in call_log_path.read_text().splitlines()]
    assert [len(batch) for batch in batches] == [2, 2, 1]
    assert {key: value for batch in batches for key, value in batch.items()} == records


def test_redis_is_imported_lazily_on_connect(monkeypatch):
    monkeypatch.setitem(sys.modules, "redis", None)
    connect = redis_connector("redis://store.example:6379/0")
    with pytest.raises(ImportError, match="'redis' package"):
        connect()
    redis_stub = SimpleNamespace(
        Redis=SimpleNamespace(from_url=lambda url: f"client of {url}")
    )
    monkeypatch.setitem(sys.modules, "redis", redis_stub)
    assert connect() == "client of redis://store.example:6379/0"


@pytest.fixture
def saved(monkeypatch):
    """Capture ``DataFrameWriter.save`` calls, since the connectors aren't installed for tests."""
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df, options)),
    )
    return calls


def test_kafka_publish_writes_values_without_keys(spark, frame, saved):
    KafkaTopic(spark, "broker:9092").publish(
        frame([("{}", 1)], "payload string, key int")
    )
    ((published_df, options),) = saved
    assert (published_df.columns, collect_tuples(published_df)) == (
        ["value"],
        [("{}",)],
    )
    assert (options["format"], options["topic"]) == ("kafka", "movie_ratings")


def test_kafka_subscribe_starts_from_earliest_offset(spark, frame, monkeypatch):
    load_options = {}
    records_df = frame(
        [("é".encode(), epoch_to_datetime(5))], "value binary, timestamp timestamp"
    )
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _, **kwargs: load_options.update(kwargs) or records_df,
    )
    topic = KafkaTopic(spark, "broker:9092", options={"maxOffsetsPerTrigger": 10})
    assert collect_tuples(topic.subscribe()) == [(epoch_to_datetime(5), "é")]
    assert load_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "movie_ratings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 10,
    }


def test_delta_append_passes_write_id_as_txn_options(spark, frame, saved):
    rating_log(spark, "log", "delta").append(
        frame([], schemas.RATINGS), WriteId("stream", 7)
    )
    assert saved[0][1] == {
        "path": "log",
        "format": "delta",
        "mode": "append",
        "txnAppId": "stream",
        "txnVersion": 7,
    }


def make_session_stub(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda checkpoint_dir: setattr(
        context, "folder", checkpoint_dir
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_falls_back_to_local_disk_only_in_local_mode():
    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        scratch.get_scratch_root(make_session_stub("yarn", checkpoint_conf))
        == "hdfs:///shared"
    )
    assert (
        scratch.get_scratch_root(make_session_stub("local[2]", checkpoint_conf))
        == "hdfs:///shared"
    )
    assert Path(scratch.get_scratch_root(make_session_stub("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_session_stub("yarn", {}))


def test_cleanup_deletes_only_released_scratch_tables(spark, tmp_path):
    def exists_on_disk(df):
        return files.exists(spark, df.inputFiles()[0])

    spark.range(1).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    outer_df = scratch.materialize(source_df, "outer")
    with scratch.scratch_scope(spark):
        inner_df = scratch.materialize(outer_df, "inner")
    assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)
    scratch.drop_materialized(outer_df, source_df)
    files.remove_temporary_folder(spark, str(tmp_path / "own"))
    assert exists_on_disk(source_df) and not exists_on_disk(outer_df)
