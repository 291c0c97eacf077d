"""Cluster near-duplicate texts by the weighted Jaccard similarity of their TF-IDF shingles.

1. Deduplicate identical texts.
2. Count each shingle's document frequency over all distinct texts. A shingle unique to one text
   cannot match, so it only adds to that text's total weight. A text with too much unique weight
   cannot have a near duplicate and is pruned.
3. Assign the remaining texts to LSH buckets by bands of consistent weighted samples of their shared
   shingles.
4. Compare each text exactly with the most central text of its buckets. This resolves most of a
   large cluster at linear cost.
5. Where a bucket still contains several clusters, pair its texts on their rarest shingles (the
   prefix and positional filters of Xiao et al., 2008). This misses no matches, and avoids comparing
   a text just below the threshold with every member of the cluster it resembles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.llm.arrays import sizes_to_offsets
from reelwise.llm.components import connected_components
from reelwise.llm.corpus_counts import (
    MESSAGES,
    BlockPartitioner,
    unpack_block_rows,
    totals,
)
from reelwise.llm.frames import cast_id_to_long, get_shuffle_partitions, store
from reelwise.llm.weighted_minhash import WeightedMinHashSampler
from reelwise.llm.words import ngrams, pad_tokens, words
from reelwise.scratch import drop_materialized

_SETS = (
    "doc_id long, centrality double, total double, shared double, shingles binary, weights binary, "
    "bands array<long>, rarest array<long>, remainders array<double>"
)
# Floating-point tolerance, so that a similarity equal to the threshold always matches.
_ROUNDING = 1e-12
_FIRST_PIVOTS = 512


class _ShingleMatrix(NamedTuple):
    """A block's texts as a sparse matrix, with an entry for each text and distinct shingle."""

    doc_ids: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def inverse_document_frequency(doc_freq: np.ndarray, n_docs: int) -> np.ndarray:
    """Return a shingle's weight: 2 if it is in one text, decreasing with log frequency to about 1.

    The lower bound is needed because near duplicates make their own shingles frequent. With plain
    IDF, the few edits within a large cluster would outweigh all the content its members share.
    """
    return 2 - np.log(doc_freq) / np.log(n_docs + 1)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    rows: int = 5,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's smallest id as ``class_id``, and a ``kept`` flag.

    Texts match if their similarity is at least ``threshold``, and clusters are the connected
    components of the matches. A pair with similarity s is missed with probability at most
    ``(1 - s**rows) ** bands``. Case and punctuation are ignored, and texts are never truncated.
    ``block_bytes`` limits the text held by each task and does not affect the result.

    A text with fewer than ``shingle_words`` words is a single shingle. A text without words matches
    only identical texts, and null is treated as empty. Texts with the same id share their matches;
    a row with a null id has no cluster and is kept. Empty input produces empty output. Other
    columns are ignored.
    """
    texts = docs.select(
        cast_id_to_long("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    members, n_distinct, total_bytes = _group_exact_duplicates(texts)
    blocks = BlockPartitioner.at_least(
        max(total_bytes / block_bytes, get_shuffle_partitions(docs.sparkSession))
    )
    grouped_docs = blocks.deal(
        texts.where("doc_id IS NOT NULL"), members.where("doc_id != node")
    )
    min_similarity = threshold - _ROUNDING
    sampler = WeightedMinHashSampler(bands, rows)
    shingle_sets = store(
        _build_weighted_sets(
            grouped_docs, blocks, n_distinct, shingle_words, min_similarity, sampler
        ),
        "sets",
    )
    clusters = _link_within_buckets(shingle_sets, min_similarity)
    drop_materialized(shingle_sets)
    cluster_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
    return members.join(clusters, "node", "left").select(
        "doc_id",
        cluster_id.alias("class_id"),
        cluster_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **cluster_options) -> DataFrame:
    """Keep one copy of the document with the smallest id in each cluster, with all its columns."""
    duplicate_ids = (
        cluster_near_duplicates(docs, **cluster_options)
        .where("NOT kept")
        .select("doc_id")
    )
    retained_docs = docs.join(store(duplicate_ids, "duplicates"), "doc_id", "left_anti")
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _group_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Group identical texts by digest.

    Returns each row with its group's smallest id as ``node``, the number of distinct texts, and the
    total size of all texts in bytes.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = store(
        texts.select("doc_id", "key", digest, F.octet_length("text").alias("bytes")),
        "digests",
    )
    representatives = store(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.sum("bytes").alias("bytes")
        ),
        "originals",
    )
    n_distinct, total_bytes = representatives.agg(
        F.count("node"), F.sum("bytes")
    ).first()
    members = store(
        digests.join(representatives, "digest").select("doc_id", "key", "node"),
        "members",
    )
    drop_materialized(digests, representatives)
    return members, n_distinct, total_bytes or 0


def _build_shingle_matrix(block: pa.Table, size: int) -> _ShingleMatrix:
    rows, is_duplicate = unpack_block_rows(block)
    rows = rows.filter(~is_duplicate)
    rows = rows.take(np.unique(rows["key"].to_numpy(), return_index=True)[1])
    tokens = words(rows["text"])
    padding = np.where(tokens.sizes > 0, np.maximum(size - tokens.sizes, 0), 0)
    shingles = ngrams(pad_tokens(tokens, 0, padding), size)
    keys, columns = np.unique(shingles.hashes, return_inverse=True)
    cells, counts = np.unique(shingles.owners << 32 | columns, return_counts=True)
    return _ShingleMatrix(
        rows["doc_id"].to_numpy(), keys, cells >> 32, cells & (2**32 - 1), counts
    )


def _build_weighted_sets(
    grouped_docs: GroupedData,
    blocks: BlockPartitioner,
    n_docs: int,
    size: int,
    threshold: float,
    sampler: WeightedMinHashSampler,
) -> DataFrame:
    """Return the shared shingles, their weights and the bucket keys of each text that may match.

    Centrality increases with shingle frequency, so an original ranks above its edited copies.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SETS))

    def count_shingles(block: pa.Table) -> pa.Table:
        matrix = _build_shingle_matrix(block, size)
        return blocks.requests(block, matrix.keys, np.bincount(matrix.columns)[None])

    def weight_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, keys, rows, columns, counts = _build_shingle_matrix(block, size)
        doc_freq = totals(responses)[0, columns]
        weights = counts * inverse_document_frequency(doc_freq, n_docs)
        total_weight = np.bincount(rows, weights, len(doc_ids))
        centrality = np.bincount(rows, weights * np.log(doc_freq), len(doc_ids))
        rows, columns, weights, doc_freq = (
            values[doc_freq > 1] for values in (rows, columns, weights, doc_freq)
        )
        shared_weight = np.bincount(rows, weights, len(doc_ids))
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(doc_ids)))

        def build_record(row: int) -> dict:
            span = slice(*offsets[row : row + 2])
            shingles = keys[columns[span]]
            doc_weights = weights[span]
            by_rarity = np.argsort(doc_freq[span], kind="stable")
            suffix_weights = doc_weights[by_rarity][::-1].cumsum()[::-1]
            # Prefix filter: a match must share a shingle whose suffix weight meets the threshold.
            prefix_mask = suffix_weights >= threshold * total_weight[row]
            return {
                "doc_id": doc_ids[row],
                "centrality": centrality[row] / total_weight[row],
                "total": total_weight[row],
                "shared": shared_weight[row],
                "shingles": shingles.tobytes(),
                "weights": doc_weights.tobytes(),
                "bands": sampler.band_keys(shingles, doc_weights),
                "rarest": shingles[by_rarity[prefix_mask]].view(np.int64),
                "remainders": suffix_weights[prefix_mask],
            }

        candidate_rows = np.flatnonzero(
            (shared_weight > 0) & (shared_weight >= threshold * total_weight)
        )
        return pa.Table.from_pylist(
            [build_record(row) for row in candidate_rows], schema
        )

    frequencies = blocks.answers(grouped_docs.applyInArrow(count_shingles, MESSAGES))
    return grouped_docs.cogroup(frequencies.groupBy("block")).applyInArrow(
        weight_shingles, _SETS
    )


def _link_within_buckets(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return connected components covering every match between texts that share an LSH band."""
    doc_stats = F.struct("centrality", "doc_id", "total", "shared").alias("text")
    band_entries = shingle_sets.select(F.explode("bands").alias("bucket"), doc_stats)
    band_entries, pairs = _pair_with_bucket_centres(band_entries, threshold)
    # Two Python operators in one stage would permanently leave each core with a second worker.
    edges = store(_verify_candidate_pairs(pairs, shingle_sets, threshold), "links")
    clusters = connected_components(edges)
    drop_materialized(edges)
    unresolved = _get_mixed_bucket_entries(band_entries, clusters, threshold)
    # Positional filter: a pair's overlap is at most the suffix weight at its rarest common shingle.
    prefix_entries = (
        shingle_sets.join(unresolved.select("text.doc_id"), "doc_id", "left_semi")
        .select("doc_id", "total", F.inline(F.arrays_zip("rarest", "remainders")))
        .selectExpr(
            "rarest AS bucket", "struct(doc_id, total, remainders AS shared) AS text"
        )
    )
    if not unresolved.isEmpty():
        clusters = _merge_clusters(
            store(prefix_entries, "entries"), clusters, shingle_sets, threshold
        )
    drop_materialized(unresolved)
    return clusters


def _merge_clusters(
    entries: DataFrame, clusters: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Merge the clusters connected by any match within the entries' buckets.

    Every new merge involves a text outside its bucket's largest cluster. Those texts are used as
    pivots in batches of increasing size, and clusters are merged after each batch.
    """
    n_pivots = _FIRST_PIVOTS
    while True:
        entries = _get_mixed_bucket_entries(entries, clusters, threshold)
        max_pivot_candidates = entries.agg(F.max("outsiders")).first()[0]
        if not max_pivot_candidates:
            return clusters
        sample_key = F.pmod(
            F.xxhash64("text.doc_id", F.lit(n_pivots)), F.col("outsiders")
        )
        is_pivot = (F.col("class_id") != F.col("largest")) & (sample_key < n_pivots)
        pairs = _get_cross_cluster_pairs(entries.where(is_pivot), entries, threshold)
        edges = store(_verify_candidate_pairs(pairs, shingle_sets, threshold), "links")
        if not edges.isEmpty():
            clusters = connected_components(clusters.union(edges))
        drop_materialized(pairs, edges)
        if max_pivot_candidates <= n_pivots:
            return clusters
        entries = entries.where(~is_pivot)
        n_pivots = 8 * n_pivots


def _may_reach_threshold(left: Column, right: Column, threshold: float) -> Column:
    """Check whether the weight-based upper bound on a pair's similarity meets the threshold."""
    max_overlap = F.least(left["shared"], right["shared"])
    return max_overlap >= threshold * (left["total"] + right["total"] - max_overlap)


def _pair_with_bucket_centres(
    entries: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Pair each text with the most central text of its buckets.

    Returns the entries of non-singleton buckets and the candidate pairs.
    """
    centres = store(
        entries.groupBy("bucket")
        .agg(F.max("text").alias("centre"), F.count("*").alias("size"))
        .where("size > 1"),
        "centres",
    )
    colliding_entries = store(entries.join(centres, "bucket"), "entries")
    drop_materialized(centres)
    pairs = (
        colliding_entries.where("text.doc_id != centre.doc_id")
        .where(_may_reach_threshold(F.col("text"), F.col("centre"), threshold))
        .groupBy("text.doc_id")
        .agg(F.max("centre")["doc_id"].alias("partner"))
    )
    return colliding_entries, pairs


def _get_mixed_bucket_entries(
    entries: DataFrame, clusters: DataFrame, threshold: float
) -> DataFrame:
    """Return the entries that may still match in buckets containing more than one cluster.

    Each entry has its ``class_id``, its bucket's ``largest`` cluster, and the number of the
    bucket's entries outside that cluster as ``outsiders``.
    """
    labelled = entries.join(
        clusters, F.col("text.doc_id") == F.col("node"), "left"
    ).select("bucket", "text", F.coalesce("component", "text.doc_id").alias("class_id"))
    mixed_buckets = store(
        labelled.groupBy("bucket", "class_id")
        .agg(F.count("*").alias("count"), F.min("text.total").alias("lightest"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.min("lightest").alias("lightest"),
        )
        .where("outsiders > 0"),
        "buckets",
    )
    best_case_match = F.expr("struct(lightest AS total, text.shared AS shared)")
    is_candidate = _may_reach_threshold(F.col("text"), best_case_match, threshold)
    remaining = store(
        labelled.join(mixed_buckets, "bucket").where(is_candidate), "entries"
    )
    drop_materialized(mixed_buckets, entries)
    return remaining


def _get_cross_cluster_pairs(
    pivots: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    pivots = pivots.select("bucket", "text", "class_id").toDF(
        "bucket", "pivot", "pivot_class"
    )
    id_columns = "text.doc_id", "pivot.doc_id"
    pairs = (
        entries.join(pivots, "bucket")
        .where("class_id != pivot_class")
        .where(_may_reach_threshold(F.col("text"), F.col("pivot"), threshold))
        .select(
            F.greatest(*id_columns).alias("doc_id"),
            F.least(*id_columns).alias("partner"),
        )
    )
    return store(pairs.distinct(), "pairs")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``doc_id``, ``partner``) pairs whose weighted Jaccard meets the threshold."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(batch["one"], batch["other"])
            is_similar = [
                _weighted_jaccard(left.as_py(), right.as_py()) >= threshold
                for left, right in set_pairs
            ]
            yield batch.select(["doc_id", "partner"]).filter(is_similar)

    doc_shingles = shingle_sets.select(
        "doc_id", F.struct("total", "shingles", "weights")
    )
    return (
        pairs.join(doc_shingles.toDF("doc_id", "one"), "doc_id")
        .join(doc_shingles.toDF("partner", "other"), "partner")
        .mapInArrow(filter_similar, "doc_id long, partner long")
    )


def _weighted_jaccard(left: dict, right: dict) -> float:
    left_shingles, right_shingles = (
        np.frombuffer(side["shingles"], np.uint64) for side in (left, right)
    )
    indices = np.minimum(
        np.searchsorted(right_shingles, left_shingles), len(right_shingles) - 1
    )
    min_weights = np.minimum(
        np.frombuffer(left["weights"]), np.frombuffer(right["weights"])[indices]
    )
    overlap = float(min_weights[right_shingles[indices] == left_shingles].sum())
    return overlap / (left["total"] + right["total"] - overlap)
