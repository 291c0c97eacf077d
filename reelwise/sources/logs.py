"""Append-only tables: the rating log and the quarantine table for rejected messages."""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelwise import files, schemas

# Approximate micro-batch size limit when a stream processes a backlog.
BATCH_LIMITS = {"maxBytesPerTrigger": str(16 * 2**30)}


class WriteId(NamedTuple):
    """Idempotency key for a single write, such as a micro-batch."""

    writer: str
    sequence: int


@dataclass(frozen=True)
class AppendTable:
    """A table that batch jobs and streams both append to.

    Each append atomically commits one ``segment=...`` folder. Spark's built-in file sink is not
    used, because its metadata log hides any file that the stream did not write.
    With ``format="delta"``, Delta Lake transactions provide the same guarantees.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, self.path)

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Append rows, creating the table if needed. Skip an already committed ``write_id``."""
        writer, sequence = write_id or WriteId(uuid.uuid4().hex, 0)
        conformed_df = schemas.conform_to_schema(df, self.schema)
        if self.format == "delta":
            conformed_df.write.save(
                path=self.path,
                format="delta",
                mode="append",
                txnAppId=writer,
                txnVersion=sequence,
            )
            return
        segment_path = posixpath.join(self.path, f"segment={writer}-{sequence}")
        if not files.exists(self.spark, segment_path):
            with files.staged_folder(self.spark, segment_path) as staging_path:
                conformed_df.write.save(staging_path, self.format)

    def read(self) -> DataFrame:
        """Read a snapshot of the rows written so far."""
        if not self.exists():
            raise files.MissingTableError(
                f"nothing has been written to {self.path} yet"
            )
        reader = self.spark.read.format(self.format)
        if self.format == "delta":
            return reader.load(self.path)
        return (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .load(self.path)
        )

    def read_stream(self, **limits: str | int) -> DataFrame:
        """Stream existing and new rows. ``limits`` replace the default micro-batch size limit."""
        reader = self.spark.readStream.format(self.format).options(
            **(limits or BATCH_LIMITS)
        )
        if self.format == "delta":
            return reader.load(self.path)
        return (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .load(self.path)
        )


def rating_log(spark: SparkSession, path: str, format: str = "parquet") -> AppendTable:
    """Open the log of all accepted ratings, used for training. User-movie pairs may repeat."""
    return AppendTable(spark, path, schemas.RATINGS, format)


def quarantine(spark: SparkSession, path: str, format: str = "parquet") -> AppendTable:
    """Open the table of rejected messages, each with its raw payload and rejection reason."""
    return AppendTable(spark, path, schemas.REJECTED_MESSAGES, format)
