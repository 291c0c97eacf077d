"""Export recommendation lists to the key-value server that the web front end reads."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from itertools import islice
from typing import Protocol

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession


class KeyValueClient(Protocol):
    """The subset of the Redis client API that the export uses."""

    def mset(self, mapping: Mapping[str, str]) -> object:
        """Set multiple keys in one call."""

    def close(self) -> None:
        """Release the connection."""


ClientFactory = Callable[[], KeyValueClient]


def export_lists(
    records: DataFrame, connect: ClientFactory, keys_per_call: int = 1000
) -> None:
    """Write each record's payload under its key, using one connection per partition.

    Values are overwritten without being read, so task retries and reruns are idempotent.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        with closing(connect()) as client:
            while batch := dict(islice(rows, keys_per_call)):
                client.mset(batch)

    records.select("store_key", "payload").foreachPartition(write_partition)


def redis_connector(url: str) -> ClientFactory:
    """Return a client factory for :func:`export_lists`. Executors need the ``redis`` package."""

    def connect() -> KeyValueClient:
        try:
            import redis
        except ImportError as error:
            raise ImportError("exporting to Redis needs the 'redis' package") from error
        return redis.Redis.from_url(url)

    return connect


def recording_connector(folder: str) -> ClientFactory:
    """Return a factory for dry-run clients that record their writes in a shared folder."""

    class RecordingClient:
        def mset(self, mapping: Mapping[str, str]) -> None:
            fs, root = FileSystem.from_uri(folder)
            fs.create_dir(root)
            name = f"{uuid.uuid4().hex}.json"
            with fs.open_output_stream(f"{root}/_{name}") as file:
                file.write(
                    json.dumps(
                        {"received_at": time.time_ns(), "records": mapping}
                    ).encode()
                )
            fs.move(f"{root}/_{name}", f"{root}/{name}")

        def close(self) -> None:
            pass

    return RecordingClient


def read_recorded_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Read each recorded ``store_key`` and ``payload``, with ``received_at`` in nanoseconds."""
    calls = spark.read.json(folder, "received_at bigint, records map<string, string>")
    return calls.selectExpr("explode(records) AS (store_key, payload)", "received_at")
