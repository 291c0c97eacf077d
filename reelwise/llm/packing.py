"""Bin packing of document pieces into as few training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    store,
)
from reelwise.llm.packing_plan import plan_packing
from reelwise.operators.frames import create_local_df
from reelwise.operators.ranking import add_row_index
from reelwise.scratch import drop_materialized

_PLACEMENTS_SCHEMA = (
    "length long, first_rank long, last_rank long, first_sequence long, first_offset long, "
    "per_sequence long"
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` in that sequence.

    Pieces need a ``doc_id``, a ``piece`` index and a ``length`` from 1 to ``capacity``, as produced
    by ``tokenize_into_pieces``; any other length raises ``ValueError``. Only the length histogram
    is collected to the driver. Pieces are ranked by length, document id and piece index, and the
    packing plan assigns a range of ranks to each placement.

    Duplicate rows and null ids are each placed separately, and empty input gives empty output.
    Other columns pass through, except that ``sequence_id`` and ``offset`` are overwritten.
    """
    payload, names = alias_passthrough_columns(pieces, "sequence_id", "offset")
    aliases = {original: alias for alias, original in names.items()}
    sort_cols = [aliases["length"], aliases["doc_id"], aliases["piece"]]
    stored = store(payload, "pieces")
    length = F.col(aliases["length"])
    histogram = dict(
        stored.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    ranked = add_row_index(stored, sort_cols, "rank")
    drop_materialized(stored)

    # Each pattern exhausts a length or a configuration, so the plan size scales with the capacity.
    plan = create_local_df(
        pieces.sparkSession, _places(histogram, capacity), _PLACEMENTS_SCHEMA
    )
    join_cond = (length == plan.length) & F.col("rank").between(
        plan.first_rank, plan.last_rank
    )
    return ranked.join(F.broadcast(plan), join_cond).select(
        *restore_passthrough_columns(names),
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[size] for size in lengths), initial=0))
    )
    sequence_id = 0
    for pattern in plan_packing(histogram, capacity):
        offset = 0
        for length, count in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += count * pattern.sequences
            yield length, first_rank, next_rank[length] - 1, sequence_id, offset, count
            offset += count * length
        sequence_id += pattern.sequences
