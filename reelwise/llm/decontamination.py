"""Detect documents that contain a benchmark item, verbatim or lightly edited.

Documents are scanned with sliding windows of about each item's length. A window is a candidate if
its SimHash is within a Hamming radius of one of the item's own windows. Edits can push every window
outside the radius, so a match on any of the item's anchors is also a candidate. Anchors are
shingles with enough combined weight that no span can reach the threshold without at least one of
them. Candidates are then verified by exact weighted shingle overlap, so there are no false
negatives. The corpus is only scanned, never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import sizes_to_offsets, ranges, run_start_mask
from reelwise.llm.frames import cast_id_to_long, store
from reelwise.llm.simhash import HammingIndex, WindowHasher
from reelwise.llm.words import Tokens, ngrams, iter_text_batches, words
from reelwise.scratch import drop_materialized

_LEAKS_SCHEMA = "doc_id long, item_id long, similarity double"
_WORD_PATTERN = r"[\pL\pN\pM]+"


class MatchConfig(NamedTuple):
    """Criteria for matching a document span to a benchmark item."""

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7

    def window(self, item_words: int) -> tuple[int, int]:
        """Return the sliding window size and stride for an item.

        The shortest span that reaches the threshold always contains one full window. Sizes are
        rounded so that items of similar length share their windows.
        """
        overlap = self.shingle_words - 1
        min_span = math.ceil(self.threshold * (item_words - overlap)) + overlap
        stride = 2 ** max(min_span.bit_length() - 3, 0)
        return (min_span // stride - 1) * stride + 1, stride


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``similarity`` for each item found in a document.

    Similarity is the largest fraction of the item's shingle weight contained in any span of the
    item's length. Shingles that occur in more items weigh less, so shared instructions contribute
    little. Case, punctuation and line breaks are ignored, and texts are not truncated. The
    benchmark is broadcast in blocks of about ``block_bytes``, with one document scan per block.

    Null and empty texts have no matches, and items shorter than a shingle never match. Duplicate
    items count once; duplicate documents are each reported. Null ids are preserved. The result is
    empty if either input is empty, and other columns are ignored.
    """
    texts = docs.select(cast_id_to_long("doc_id"), "text")
    items = _with_common_shingles(benchmark, config.shingle_words)
    item_count, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_leaks = [
        _scan(
            texts,
            items.filter(F.pmod("key", num_blocks) == block).toArrow(),
            item_count,
            config,
        )
        for block in range(num_blocks)
    ]
    drop_materialized(items)
    return reduce(DataFrame.union, block_leaks)


def expand_benchmark_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return ``item_id`` and ``text`` for each item and each line of at least ``min_words`` words.

    Searching for individual lines also detects items that have had some lines removed. Lines shared
    by different items, such as instructions, are not added. Null and empty items add no lines.
    """
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = (
        benchmark.select("item_id", F.xxhash64("text").alias("item"), line)
        .filter(F.regexp_count("line", F.lit(_WORD_PATTERN)) >= min_words)
        .groupBy("line")
        .agg(
            F.min("item_id").alias("item_id"),
            (F.min("item") == F.max("item")).alias("is_own"),
        )
        .filter("is_own")
    )
    return benchmark.select("item_id", "text").union(lines.select("item_id", "line"))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with ``contaminated``, ``n_items`` and max ``similarity`` (or 0)."""
    summary = leaks.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max("similarity").alias("similarity"),
    )
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("similarity").alias("contaminated"),
            "n_items",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents with leaks. Rows sharing an id, even null, are kept or dropped together."""
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def _with_common_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items and add ``common``: their shared shingles, each with its item count."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = ngrams(words(texts), shingle_words)
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    items = (
        benchmark.select(cast_id_to_long("item_id"), "text")
        .filter("text IS NOT NULL")
        .withColumn("key", F.xxhash64("item_id", "text"))
    )
    item_shingles = items.select(
        "key", F.explode(hash_shingles("text")).alias("shingle")
    ).distinct()
    shared_counts = store(
        item_shingles.groupBy("shingle").count().filter("count > 1"), "common-shingles"
    )
    common = F.collect_list(F.struct("shingle", "count")).alias("common")
    common_by_item = (
        item_shingles.join(shared_counts, "shingle").groupBy("key").agg(common)
    )
    result = store(items.distinct().join(common_by_item, "key", "left"), "items")
    drop_materialized(shared_counts)
    return result


def _scan(
    texts: DataFrame, items: pa.Table, item_count: int, config: MatchConfig
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkIndex(broadcast_items.value, item_count, config)
        item_ids = broadcast_items.value["item_id"].combine_chunks()
        for batch in batches:
            doc_ids = batch["doc_id"]
            for text_batch in iter_text_batches(batch["text"]):
                if matches := index.search(words(text_batch)):
                    doc_idx, item_idx = zip(*matches)
                    columns = [
                        doc_ids.take(doc_idx),
                        item_ids.take(item_idx),
                        list(matches.values()),
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "item_id", "similarity"]
                    )
                doc_ids = doc_ids[len(text_batch) :]

    leaks = store(texts.mapInArrow(search_partition, _LEAKS_SCHEMA), "leaks")
    broadcast_items.unpersist()
    return leaks


class _BenchmarkItem:
    """The IDF-weighted shingles of one benchmark item."""

    def __init__(
        self, shingles: np.ndarray, common_shingles: list[dict] | None, item_count: int
    ):
        self._length = len(shingles)
        self._keys, self._counts = np.unique(shingles, return_counts=True)
        shared_counts = {
            entry["shingle"]: entry["count"] for entry in common_shingles or ()
        }
        frequency = np.array(
            [shared_counts.get(key, 1) for key in self._keys.view(np.int64).tolist()]
        )
        weights = np.log1p(item_count / frequency)
        self._shares = weights / (weights @ self._counts)

    def anchors(self, threshold: float) -> np.ndarray:
        """Return enough of the rarest shingles that the rest cannot reach the threshold."""
        order = np.argsort(self._shares, kind="stable")
        cumulative_weight = np.cumsum((self._shares * self._counts)[order])
        # The tolerance accounts for the rounding of overlap scores.
        return self._keys[order[cumulative_weight >= threshold - 1e-9]]

    def best_overlap(self, shingles: np.ndarray) -> float:
        """Return the largest fraction of this item's weight in any item-length shingle window."""
        key_idx = np.minimum(np.searchsorted(self._keys, shingles), len(self._keys) - 1)
        positions = np.flatnonzero(self._keys[key_idx] == shingles)
        if not len(positions):
            return 0.0
        positions = positions[np.argsort(key_idx[positions], kind="stable")]
        key_idx = key_idx[positions]
        # Within a window, count a shingle at most as many times as it occurs in the item.
        lag_idx = np.arange(len(positions)) - self._counts[key_idx]
        is_excess = (lag_idx >= 0) & (key_idx[lag_idx.clip(0)] == key_idx)
        starts = np.maximum(
            positions - self._length + 1,
            np.where(is_excess, positions[lag_idx.clip(0)] + 1, 0),
        )
        weights = self._shares[key_idx]
        size = len(shingles) + 1
        deltas = np.bincount(starts, weights, size) - np.bincount(
            positions + 1, weights, size
        )
        return round(float(deltas.cumsum().max()), 9)


class _BenchmarkIndex:
    """Search index for a block of items: one Hamming index per window shape and one for anchors."""

    def __init__(self, items: pa.Table, item_count: int, config: MatchConfig):
        tokens = words(items["text"])
        shingles, offsets = ngrams(tokens, config.shingle_words)
        self._matching = config
        self._sizes = tokens.sizes
        self._items = {}
        items_by_window = defaultdict(list)
        for item_idx, common_shingles in enumerate(items["common"].to_pylist()):
            if len(
                item_shingles := shingles[offsets[item_idx] : offsets[item_idx + 1]]
            ):
                self._items[item_idx] = _BenchmarkItem(
                    item_shingles, common_shingles, item_count
                )
                items_by_window[config.window(int(self._sizes[item_idx]))].append(
                    item_idx
                )
        self._longest = max((size for size, _ in items_by_window), default=1)
        self._indexes = {}
        for (size, stride), item_indices in items_by_window.items():
            sizes = self._sizes[item_indices]
            hashes = tokens.hashes[ranges(tokens.offsets[item_indices], sizes)]
            _, fingerprints = WindowHasher(
                Tokens(hashes, sizes_to_offsets(sizes)), size
            ).windows(size, 1)
            index = HammingIndex(fingerprints, config.radius)
            self._indexes[size, stride] = index, np.repeat(
                item_indices, sizes - size + 1
            )
        anchors = [item.anchors(config.threshold) for item in self._items.values()]
        self._anchors = HammingIndex(
            np.concatenate([np.empty(0, np.uint64), *anchors]), 0
        )
        self._anchor_owners = np.repeat(
            list(self._items), [len(keys) for keys in anchors]
        )

    def search(self, tokens: Tokens) -> dict[tuple[int, int], float]:
        """Return the similarity of each match, keyed by (document index, item index)."""
        shingles, offsets = ngrams(tokens, self._matching.shingle_words)
        matches = {}
        for doc_idx, item_idx, start, stop in self._candidates(
            tokens, Tokens(shingles, offsets)
        ):
            span = shingles[offsets[doc_idx] : offsets[doc_idx + 1]][
                max(start, 0) : stop
            ]
            similarity = self._items[item_idx].best_overlap(span)
            if similarity >= matches.get((doc_idx, item_idx), self._matching.threshold):
                matches[doc_idx, item_idx] = similarity
        return matches

    def _candidates(
        self, tokens: Tokens, shingles: Tokens
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the document, item and word span around each cluster of window and anchor hits."""
        hasher = WindowHasher(tokens, self._longest)
        hits = [np.empty(0, np.int64)]
        for window, (index, entry_to_item) in self._indexes.items():
            starts, fingerprints = hasher.windows(*window)
            for probe, entry in index.matches(fingerprints):
                hits.append(np.unique(entry_to_item[entry] << 32 | starts[probe]))
        starts = ranges(tokens.offsets[:-1], shingles.sizes)
        for probe, entry in self._anchors.matches(shingles.hashes):
            hits.append(self._anchor_owners[entry] << 32 | starts[probe])
        item_idx, positions = np.divmod(np.unique(np.concatenate(hits)), 2**32)
        doc_idx = np.searchsorted(tokens.offsets, positions, "right") - 1
        positions, item_sizes = (
            positions - tokens.offsets[doc_idx],
            self._sizes[item_idx],
        )
        is_first = run_start_mask(item_idx, doc_idx) | (
            np.diff(positions, prepend=0) > 3 * item_sizes
        )
        stops = (positions + 2 * item_sizes)[np.roll(is_first, -1)]
        cluster_columns = (
            column[is_first].tolist()
            for column in (doc_idx, item_idx, positions - item_sizes)
        )
        return zip(*cluster_columns, stops.tolist())
