"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelwise.operators.frames import create_local_df
from tests.awkward_tables import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # An unusual UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: create_local_df(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def computed(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is written or collected, including inside jobs and streams."""
    captured_dfs = []

    def spy_on(cls: type, method_name: str) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_dfs.append(self._df if cls is DataFrameWriter else self)
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("parquet", "save", "text"):
        spy_on(DataFrameWriter, method_name)
    for method_name in ("collect", "toArrow"):
        spy_on(type(spark.range(0)), method_name)
    return captured_dfs


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
