"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Job defaults. Values set by the cluster or spark-submit take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(app_name: str) -> SparkSession:
    """Get or create a job's session and apply defaults for any unset settings."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_stateful_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create an isolated session for one stateful stream, copying the settings of ``spark``.

    State can grow to one row per user, so the state store defaults to disk-backed RocksDB.
    """
    session = spark.newSession()
    session.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Submit independent Spark actions concurrently, so stragglers don't leave the cluster idle.

    Results are returned in the order of ``actions``. The first failure is raised after all finish.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
