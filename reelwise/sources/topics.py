"""The rating topic: unkeyed UTF-8 JSON messages, backed by Kafka or a folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise import files, schemas
from reelwise.sources.logs import AppendTable, WriteId

# The topic that the rating form publishes to.
TOPIC_NAME = "movie_ratings"


class Topic(Protocol):
    """A topic where producers write ``payload`` and consumers read ``arrived_at`` and ``payload``.

    Implementations are dataclasses, so they can be rebound to another session with ``replace``.
    """

    spark: SparkSession

    def publish(self, messages: DataFrame, write_id: WriteId | None = None) -> None:
        """Publish one message per row."""

    def read(self) -> DataFrame:
        """Read the messages published so far as a batch."""

    def subscribe(self) -> DataFrame:
        """Read messages as a stream, starting from the earliest on the first run."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, which unlike line-delimited text can hold any payload.

    ``limits`` are file source options such as ``maxFilesPerTrigger``.
    """

    spark: SparkSession
    path: str
    limits: Mapping[str, str | int] = field(default_factory=dict)

    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self.path, schemas.MESSAGES)

    def create(self) -> FolderTopic:
        """Create the folder, so that consumers can start before the first message."""
        files.make_folder(self.spark, self.path)
        return self

    def publish(self, messages: DataFrame, write_id: WriteId | None = None) -> None:
        self._table().append(
            messages.withColumn("arrived_at", F.current_timestamp()), write_id
        )

    def read(self) -> DataFrame:
        return self._table().read()

    def subscribe(self) -> DataFrame:
        return self._table().read_stream(**self.limits)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed through to Spark's Kafka connector.

    Delivery is at-least-once, so a retried write may produce duplicates. These are removed when
    the log is deduplicated for training.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str | int] = field(default_factory=dict)

    def _settings(self, **defaults: str | int) -> dict[str, str | int]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @staticmethod
    def _messages(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
        )

    def publish(self, messages: DataFrame, write_id: WriteId | None = None) -> None:
        records = messages.select(F.col("payload").alias("value"))
        records.write.save(
            format="kafka", mode="append", **self._settings(topic=self.name)
        )

    def read(self) -> DataFrame:
        settings = self._settings(subscribe=self.name)
        return self._messages(self.spark.read.load(format="kafka", **settings))

    def subscribe(self) -> DataFrame:
        settings = self._settings(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=100_000_000,
        )
        return self._messages(self.spark.readStream.load(format="kafka", **settings))
