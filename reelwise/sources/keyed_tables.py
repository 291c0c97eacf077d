"""Unique-key tables with upsert support, for recommendations, current ratings and aggregates."""

from __future__ import annotations

import posixpath
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise import files, schemas
from reelwise.sources.buckets import (
    BucketedTable,
    collect_bucket_ids,
    prune_by_buckets,
    with_bucket,
)
from reelwise.sources.versions import (
    latest_version_path,
    list_versions,
    stage_new_version,
    version_path,
)

_SNAPSHOT = "snapshot"
_UPSERTS = "upserts"


class _EmptyUpsertError(Exception):
    """Raised to abort a staged upsert that contains no rows."""


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table: a Parquet snapshot plus subsequent upserts.

    An upsert writes only its own rows, so its cost scales with batch size rather than table size.
    It replaces rows with matching keys; if ``precedence`` columns are set, only rows that rank
    lower on them. Every ``max_upserts`` upserts are compacted into one. The snapshot is rewritten
    only once the estimated bytes written by compaction exceed both its size and ``slack_bytes``.
    All files are bucketed by ``lookup_keys`` (default: ``keys``), so lookups can prune by bucket.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    lookup_keys: tuple[str, ...] = ()
    max_upserts: int = 64
    slack_bytes: int = 2**28

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(list_versions(self.spark, self.path))

    def create(self) -> KeyedTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            with stage_new_version(self.spark, self.path) as folder:
                files.make_folder(self.spark, posixpath.join(folder, _SNAPSHOT))
        return self

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        with stage_new_version(self.spark, self.path) as folder:
            self._snapshot(folder).write(schemas.conform_to_schema(df, self.schema))

    def upsert(self, df: DataFrame) -> bool:
        """Upsert ``df``, which must have unique keys, and return whether it had any rows.

        The operation is idempotent.
        """
        self.create()._tidy_up()
        with suppress(_EmptyUpsertError), stage_new_version(
            self.spark, self._upserts()[0]
        ) as folder:
            self._write_changes(schemas.conform_to_schema(df, self.schema), folder)
            if (
                self.spark.read.schema(self.schema)
                .parquet(f"{folder}/part-*")
                .isEmpty()
            ):
                raise _EmptyUpsertError
            return True
        return False

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the lookup keys in ``only``.

        The result is isolated from later writes.
        """
        snapshot, changes, num_upserts = self._scan(only)
        if not num_upserts:
            return snapshot.drop("version")
        # Deduplicate only changed keys, to avoid shuffling the snapshot while changes are small.
        join_condition = [snapshot[key].eqNullSafe(changes[key]) for key in self.keys]
        unchanged = snapshot.join(changes, join_condition, "left_anti")
        if self.precedence:
            changes = self._winners(
                snapshot.join(changes, join_condition, "left_semi").union(changes)
            )
        elif num_upserts > 1:
            changes = self._winners(changes)
        return unchanged.unionByName(changes.drop("first_version")).drop("version")

    def read_outcomes(self) -> DataFrame:
        """Read the current rows, each with its ``outcome`` from the last non-empty upsert.

        The outcome is ``inserted``, ``updated`` or ``unchanged``.
        """
        snapshot, changes, num_upserts = self._scan()
        outcome = (
            F.when(F.col("version") < max(num_upserts, 1), "unchanged")
            .when(F.col("first_version") < num_upserts, "updated")
            .otherwise("inserted")
        )
        deduplicated = self._winners(snapshot.unionByName(changes))
        return deduplicated.withColumn("outcome", outcome).drop(
            "version", "first_version"
        )

    @property
    def _layout(self) -> tuple[str, ...]:
        return self.lookup_keys or self.keys

    def _snapshot(self, version_folder: str) -> BucketedTable:
        path = posixpath.join(version_folder, _SNAPSHOT)
        return BucketedTable(self.spark, path, self.schema, self._layout)

    def _series(self) -> tuple[str, int]:
        """Return the upserts root and current generation. Each compaction starts a new one."""
        folder = posixpath.join(latest_version_path(self.spark, self.path), _UPSERTS)
        return folder, max(list_versions(self.spark, folder), default=1)

    def _upserts(self) -> tuple[str, list[int]]:
        folder = version_path(*self._series())
        return folder, list_versions(self.spark, folder)

    def _tidy_up(self) -> None:
        (upserts_root, generation), (folder, versions) = self._series(), self._upserts()
        if not versions:
            return
        snapshot_path = self._snapshot(posixpath.dirname(upserts_root)).path
        rewritten_bytes = generation * files.size_in_bytes(self.spark, folder)
        if (
            rewritten_bytes > self.slack_bytes
            and rewritten_bytes > files.size_in_bytes(self.spark, snapshot_path)
        ):
            self.replace(self.read())
        elif len(versions) >= self.max_upserts:
            compacted = self._winners(self._changes(folder, versions)).drop(
                "version", "first_version"
            )
            with stage_new_version(self.spark, upserts_root) as next_generation_folder:
                self._write_changes(compacted, version_path(next_generation_folder, 1))

    def _write_changes(self, df: DataFrame, folder: str) -> None:
        with_bucket(df, *self._layout).sortWithinPartitions("bucket").write.parquet(
            folder
        )

    def _changes(
        self, folder: str, versions: list[int], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, bucket int, version int")
        paths = [version_path(folder, version) for version in versions]
        return prune_by_buckets(
            reader.option("basePath", folder).parquet(*paths), bucket_ids
        )

    def _scan(self, only: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int]:
        """Return the snapshot (``version`` 0), the upserts (versions from 1) and their count."""
        keys, bucket_ids = list(self._layout), None
        if only is not None:
            only = only.to(
                StructType([StructType.fromDDL(self.schema)[key] for key in keys])
            )
            bucket_ids = collect_bucket_ids(only, *keys)
        folder, versions = self._upserts()
        snapshot = self._snapshot(folder.rpartition(f"/{_UPSERTS}/")[0]).read(
            bucket_ids
        )
        dfs = [snapshot.withColumn("version", F.lit(0))]
        dfs.append(
            self._changes(folder, versions, bucket_ids) if versions else dfs[0].limit(0)
        )
        if only is not None:
            dfs = [
                df.join(only.distinct(), keys, "left_semi").select(df.columns)
                for df in dfs
            ]
        return *dfs, len(versions)

    def _winners(self, versioned_df: DataFrame) -> DataFrame:
        """Deduplicate to the current row per key, adding the ``first_version`` containing it."""
        # When precedence columns are set, ties keep the earlier version.
        version_order = -F.col("version") if self.precedence else F.col("version")
        value_columns = [
            name
            for name in versioned_df.columns
            if name not in self.keys + self.precedence
        ]
        deduplicated = versioned_df.groupBy(*self.keys).agg(
            F.max(
                F.struct(
                    *self.precedence, version_order.alias("_recency"), *value_columns
                )
            ).alias("winner"),
            F.min("version").alias("first_version"),
        )
        return deduplicated.select("*", "winner.*").select(
            *versioned_df.columns, "first_version"
        )


def open_recommendation_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the key-value store of recommendation lists."""
    return KeyedTable(spark, path, schemas.STORED_LISTS, keys=("store_key",))


def open_current_ratings(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table holding the latest rating per user and movie.

    Ratings are ordered by event time regardless of arrival order. Ties keep the highest rating.
    """
    return KeyedTable(
        spark,
        path,
        schemas.RATINGS,
        keys=schemas.RATING_KEY_COLUMNS,
        precedence=("rated_at", "rating"),
    )
