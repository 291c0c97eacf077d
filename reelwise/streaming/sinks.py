"""Helpers for starting streaming queries.

Every streaming job takes an optional trigger ``interval``. If set, e.g. to ``"10 seconds"``, the
job runs until stopped. Otherwise it processes the available data and exits, which suits scheduled
runs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwise.scratch import scratch_scope
from reelwise.sources.logs import WriteId


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, WriteId], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on every micro-batch. If it raises, the query fails.

    A restart then replays that batch with the same rows and the same :class:`WriteId`. The id
    includes the checkpoint's query id, so several streams can append to one table. Scratch
    tables created by ``batch_handler`` are deleted after each batch.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, WriteId(query_id.result(), batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    return query
