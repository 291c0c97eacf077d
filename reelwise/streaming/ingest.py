"""Rating ingestion: publish form submissions to the topic and load its messages into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.operators import messages
from reelwise.operators.catalog import title_ids
from reelwise.operators.frames import cached
from reelwise.operators.ratings import dedupe_ratings
from reelwise.scratch import materialize
from reelwise.session import run_concurrently
from reelwise.sources.keyed_tables import KeyedTable
from reelwise.sources.logs import AppendTable, WriteId
from reelwise.sources.topics import Topic
from reelwise.streaming.sinks import for_each_batch


def forward_submissions(
    submissions: DataFrame,
    movies: DataFrame,
    topic: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a message for each valid submission of a known title, as submissions arrive.

    The catalog is read once at job startup.
    """
    title_lookup = materialize(title_ids(movies), "titles")

    def publish_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        topic.publish(
            messages.encode_messages(
                messages.submissions_to_ratings(batch_df, title_lookup)
            ),
            write_id,
        )

    return for_each_batch(submissions, publish_batch, checkpoint, interval)


def ingest_ratings(
    topic: Topic,
    log: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid messages to the log and invalid ones to the quarantine table, exactly once.

    Duplicate, late and updated ratings are all logged, then deduplicated when the log is cleaned.
    The stream therefore needs no state or watermark, and never drops late data.
    """

    def quarantine_rejected(rejected: DataFrame, write_id: WriteId) -> None:
        if not (quarantine.exists() and rejected.isEmpty()):
            quarantine.append(rejected, write_id)

    def append_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        # Cache so both writes share one parse. Only rejected messages need their raw payload.
        payload = F.when(F.col("status") != messages.VALID, F.col("payload"))
        with cached(
            messages.decode_messages(batch_df).withColumn("payload", payload)
        ) as decoded:
            valid, rejected = messages.split_rejects(decoded)
            writes = [
                partial(log.append, valid, write_id),
                partial(quarantine_rejected, rejected, write_id),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    return for_each_batch(topic.subscribe(), append_batch, checkpoint, interval)


def track_current_ratings(
    topic: Topic,
    current_ratings: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming ratings into the current ratings table.

    The table resolves the latest rating per user-movie pair, so the stream needs no per-key state.
    """
    current_ratings.create()

    def upsert_batch(batch_df: DataFrame, _: WriteId) -> None:
        current_ratings.upsert(dedupe_ratings(messages.extract_valid_ratings(batch_df)))

    return for_each_batch(topic.subscribe(), upsert_batch, checkpoint, interval)
