"""Hash-bucketed Parquet tables, so that looking up a few keys reads only a few files.

Rows are sorted by ``bucket``, which lets Parquet skip row groups and pages. A large table is also
partitioned into one folder per shuffle partition, and only the matching folders are listed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise import files
from reelwise.scratch import scratch_folder

NUM_BUCKETS = 2**16

# Above this many buckets, the filter would skip almost no Parquet pages.
_MAX_FILTERED_BUCKETS = 1024


def with_bucket(df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``bucket`` column by hashing the key columns."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(*keys), NUM_BUCKETS).cast("int"))


def collect_bucket_ids(df: DataFrame, *keys: str) -> list[int]:
    """Collect the keys' distinct bucket IDs: at most ``NUM_BUCKETS``, regardless of row count."""
    return (
        with_bucket(df, *keys)
        .select("bucket")
        .distinct()
        .toArrow()["bucket"]
        .to_pylist()
    )


def prune_by_buckets(df: DataFrame, bucket_ids: Collection[int] | None) -> DataFrame:
    """Filter to the given buckets and drop the ``bucket`` column.

    The filter is skipped if ``bucket_ids`` is None or has more than ``_MAX_FILTERED_BUCKETS`` IDs.
    """
    if bucket_ids is not None and len(bucket_ids) <= _MAX_FILTERED_BUCKETS:
        df = df.filter(
            f"bucket IN ({', '.join(map(str, bucket_ids))})" if bucket_ids else "false"
        )
    return df.drop("bucket")


@dataclass(frozen=True)
class BucketedTable:
    """A write-once table bucketed for lookups by ``keys``."""

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]

    def write(self, df: DataFrame) -> None:
        """Create the table. Rebalancing splits a hot key's partition across several tasks."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (
            with_bucket(df, *self.keys)
            .withColumn("part", F.col("bucket") % num_partitions)
            .hint("rebalance", "part")
            .sortWithinPartitions("part", "bucket", *self.keys)
            .write.partitionBy("part")
            .parquet(posixpath.join(self.path, f"parts={num_partitions}"))
        )

    def read(self, bucket_ids: Collection[int] | None = None) -> DataFrame:
        """Read a superset of the rows in the given buckets, or all rows by default."""
        folders = []
        for name in files.list_names(self.spark, self.path):
            root, num_partitions = posixpath.join(self.path, name), int(
                name.removeprefix("parts=")
            )
            partitions = (
                range(num_partitions)
                if bucket_ids is None
                else {b % num_partitions for b in bucket_ids}
            )
            paths = (
                [root]
                if len(partitions) == num_partitions
                else [f"{root}/part={p}" for p in partitions]
            )
            folders += [path for path in paths if files.exists(self.spark, path)]
        reader = self.spark.read.schema(f"{self.schema}, bucket int")
        return prune_by_buckets(
            reader.parquet(*folders, recursiveFileLookup=True), bucket_ids
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose keys appear in ``keys_df``."""
        return self.read(collect_bucket_ids(keys_df, *self.keys))


def create_bucketed_copy(df: DataFrame, key: str) -> BucketedTable:
    """Copy ``df`` to a scratch table bucketed by a 64-bit ID, for repeated small lookups."""
    spark = df.sparkSession
    df = df.withColumn(key, F.col(key).cast("bigint"))
    table = BucketedTable(
        spark, scratch_folder(spark, "buckets"), df.schema.toDDL(), (key,)
    )
    table.write(df)
    return table
