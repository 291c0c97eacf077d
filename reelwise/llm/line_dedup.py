"""Deduplicate runs of lines across the corpus using content-defined chunking.

A rolling hash over a window of line hashes decides whether the middle line is a chunk boundary.
This depends only on the window, so a passage is split the same way wherever it appears. A chunk
runs from one boundary to the next, inclusive. The boundary probability grows with the window's byte
length, so a chunk may be two paragraphs or a dozen menu entries. Only built-in Spark functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import bind, store, remove_spans
from reelwise.scratch import drop_materialized

REACH = 1
SPACING = 256

# Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
_GROWING_SIDE = "shuffle_hash"


def chunk_spans(lines: Column, reach: int = REACH, spacing: int = SPACING) -> Column:
    """Return the 1-based ``first`` and ``last`` line number of each chunk in an array of lines.

    A line's window is the line itself plus ``reach`` lines on either side. The line is a boundary
    if the window's rolling hash modulo ``spacing`` is less than the window's byte length, or if it
    is the first or last line. A single-line text has no chunks.
    """

    def get_hash_and_size(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"), F.octet_length(line).alias("bytes")
        )

    def find_boundaries(line_stats: Column) -> Column:
        def is_boundary(line_number: Column) -> Column:
            rolling_hash = F.lit(0).cast("long")
            window_bytes = F.lit(0)
            for offset in range(2 * reach + 1):
                line = F.get(line_stats, line_number + (reach - offset - 1))
                rolling_hash = rolling_hash.bitwiseXOR(
                    _rotate_left(F.zeroifnull(line["hash"]), offset)
                )
                window_bytes += F.zeroifnull(line["bytes"])
            return line_number.isin(1, F.size(line_stats)) | (
                F.pmod(rolling_hash, spacing) < window_bytes
            )

        return F.filter(F.sequence(F.lit(1), F.size(line_stats)), is_boundary)

    def to_spans(boundaries: Column) -> Column:
        return F.zip_with(
            F.slice(boundaries, 1, F.size(boundaries) - 1),
            F.slice(boundaries, 2, F.size(boundaries) - 1),
            lambda first, last: F.struct(first.alias("first"), last.alias("last")),
        )

    return bind(bind(F.transform(lines, get_hash_and_size), find_boundaries), to_spans)


def remove_repeated_chunks(
    docs: DataFrame, reach: int = REACH, spacing: int = SPACING, min_bytes: int = 50
) -> DataFrame:
    """Remove duplicate chunks from each row's ``text`` and add a ``removed_lines`` count.

    A chunk of at least ``min_bytes`` is removed if an identical chunk occurs earlier in the same
    text or under a lower ``doc_id`` (nulls first), so the first occurrence of every line is kept.
    Two adjacent lines totalling at least ``spacing`` bytes form a chunk regardless of context and
    are always detected. Lines are split on line feeds, and texts are never truncated.

    Null, empty and single-line texts are unchanged. Rows with the same id and text count as one
    document and get the same result. Empty input produces empty output. An existing
    ``removed_lines`` column is replaced.
    """
    keyed_docs = docs.select("doc_id", "text", _row_key().alias("key")).filter(
        "text IS NOT NULL"
    )
    candidates = _chunks_with_repeated_hashes(keyed_docs, reach, spacing, min_bytes)
    duplicates = candidates.join(
        _first_occurrences(keyed_docs, candidates), ["key", "span"], "left_anti"
    )
    removals = store(_collect_spans_by_row(duplicates), "repeated-chunks")
    drop_materialized(candidates)

    # To avoid name collisions, the join adds only one column, which the result overwrites anyway.
    removals = removals.select(F.struct("key", "spans").alias("removed_lines"))
    spans = F.col("removed_lines.spans")
    joined = docs.drop("removed_lines").join(
        removals.hint(_GROWING_SIDE), _row_key() == F.col("removed_lines.key"), "left"
    )
    retained_lines = remove_spans(_split_lines(), spans)
    return joined.withColumns(
        {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(
                F.array_join(retained_lines, "\n")
            ),
            "removed_lines": F.when(spans.isNull(), 0).otherwise(
                F.size(_split_lines()) - F.size(retained_lines)
            ),
        }
    )


def _chunks_with_repeated_hashes(
    keyed_docs: DataFrame, reach: int, spacing: int, min_bytes: int
) -> DataFrame:
    """Return the ``key`` and ``span`` of chunks whose hash is not unique. No text is shuffled."""

    def hash_chunks(lines: Column) -> Column:
        def hash_content(content: Column) -> Column:
            return F.when(F.octet_length(content) >= min_bytes, F.xxhash64(content))

        return F.transform(
            chunk_spans(lines, reach, spacing),
            lambda span: F.struct(
                span.alias("span"),
                bind(_chunk_text(lines, span), hash_content).alias("hash"),
            ),
        )

    chunks = store(
        keyed_docs.select("key", F.inline(bind(_split_lines(), hash_chunks))).filter(
            "hash IS NOT NULL"
        ),
        "chunks",
    )
    # Materializing both sides lets Spark split join partitions skewed by a frequent chunk.
    duplicate_hashes = store(
        chunks.groupBy("hash").count().filter("count > 1").select("hash"), "hashes"
    )
    candidates = store(
        chunks.join(duplicate_hashes, "hash", "left_semi").drop("hash"), "suspects"
    )
    drop_materialized(chunks, duplicate_hashes)
    return candidates


def _first_occurrences(keyed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the earliest candidate for each distinct chunk text.

    With partial aggregation, a task shuffles each distinct chunk text only once.
    """

    def extract_chunks(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                span.alias("span"), _chunk_text(lines, span).alias("bytes")
            ),
        )

    return (
        keyed_docs.join(_collect_spans_by_row(candidates).hint(_GROWING_SIDE), "key")
        .select("doc_id", "key", F.inline(bind(_split_lines(), extract_chunks)))
        .groupBy("bytes")
        .agg(F.min(F.struct("doc_id", "key", "span")).alias("earliest"))
        .select("earliest.key", "earliest.span")
    )


def _collect_spans_by_row(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("key").agg(F.collect_set("span").alias("spans"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _chunk_text(lines: Column, span: Column) -> Column:
    return F.array_join(
        F.slice(lines, span["first"], span["last"] - span["first"] + 1), "\n"
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
