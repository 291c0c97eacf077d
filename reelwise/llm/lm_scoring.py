"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is estimated from the target documents and a background model from all
documents. They share the same order, smoothing and vocabulary, so a token's two losses differ only
because of the training data. Neither model is ever collected in one place: each block of documents
receives the exact corpus-wide counts of only its own n-grams. A first exchange assigns ids to the
shared vocabulary, so that the second can shuffle n-grams under compact keys.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import run_start_mask
from reelwise.llm.corpus_counts import (
    MESSAGES,
    BlockPartitioner,
    unpack_block_rows,
    sum_by_index,
    totals,
)
from reelwise.llm.frames import cast_id_to_long, get_shuffle_partitions
from reelwise.llm.ngram_keys import FIRST_TOKEN_ID, ngram_keys
from reelwise.llm.words import Tokens, words

_SCORES_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
_UNKNOWN_WORD = FIRST_TOKEN_ID
# The smallest key holds the count of the empty n-gram, which occurs once per token.
_EMPTY_KEY = np.uint64(0)
# The largest key holds the vocabulary size, summed like an n-gram count but in fixed-point units.
_VOCABULARY_KEY = np.uint64(2**64 - 1)
_ONE_WORD = 2**20


class _NgramOccurrences(NamedTuple):
    """The n-grams of a block. ``keys`` has a row for each order and a column for each token.

    ``written`` holds each word's index into the block's distinct words.
    ``vocabulary`` is the block's contribution to the vocabulary size: each in-vocabulary word is
    weighted by the fraction of its target occurrences that fall in this block.
    """

    doc_ids: pa.ChunkedArray
    is_target: np.ndarray
    lengths: np.ndarray
    written: Tokens
    keys: np.ndarray
    vocabulary: float


def cross_entropy_difference(
    docs: DataFrame,
    targets: DataFrame,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 100.0,
    block_bytes: int = 3 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token. The score is the mean per-token target loss minus background loss,
    so a lower score means the text is more similar to the documents whose ``doc_id`` is in
    ``targets``. Scoring is leave-one-out: a document's own counts are excluded from both models.

    Tokens are the lowercased words of the full text plus an end-of-text token. Words that occur
    fewer than ``min_count`` times in the targets map to a single unknown token in both models. Each
    order is smoothed with ``smoothing`` pseudo-counts from the next lower order, and the lowest
    from a uniform distribution. ``block_bytes`` limits the text held by each task and does not
    affect the result.

    Null and empty texts contain only the end-of-text token. Duplicate rows are counted separately,
    and rows with a null id are scored but are never targets. Without targets, every word is
    unknown. Empty input produces empty output. Other columns are ignored.
    """
    key = F.coalesce(cast_id_to_long("doc_id"), F.xxhash64("text")).alias("key")
    texts = docs.select(cast_id_to_long("doc_id"), "text", key)
    target_keys = targets.select(cast_id_to_long("doc_id")).dropna().toDF("key")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitioner = BlockPartitioner.at_least(
        max(total_bytes / block_bytes, get_shuffle_partitions(docs.sparkSession))
    )

    def count_words(block: pa.Table) -> pa.Table:
        rows, is_target = unpack_block_rows(block)
        keys, encoded = _dictionary_encode_words(rows["text"])
        return partitioner.requests(
            block, keys, sum_by_index(encoded.hashes, [is_target[encoded.owners]])
        )

    def rank_words(sums: np.ndarray) -> np.ndarray:
        target_counts = sums[0]
        ranks = np.argsort(np.argsort(-target_counts, kind="stable"))
        return np.array([target_counts, ranks]) * (target_counts >= min_count)

    def count_ngrams(block: pa.Table, responses: pa.Table) -> pa.Table:
        return partitioner.requests(
            block,
            *_count_block_ngrams(
                _extract_ngram_occurrences(block, responses, partitioner, order)
            ),
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        is_word_count = responses["of_words"].to_numpy()
        occurrences = _extract_ngram_occurrences(
            block, responses.filter(is_word_count), partitioner, order
        )
        counts = totals(responses.filter(~is_word_count), measures=2)
        # Add 2 for the unknown and end-of-text tokens.
        vocab_size = round(counts[0, -1] / _ONE_WORD) + 2
        return _score_texts(occurrences, counts, order, smoothing, vocab_size)

    grouped_docs = partitioner.deal(texts, target_keys)
    word_counts = partitioner.answers(
        grouped_docs.applyInArrow(count_words, MESSAGES), rank_words
    )
    # Both later steps reuse this shuffle, so the vocabulary is aggregated and ranked only once.
    word_counts = word_counts.repartition("block")
    requests = grouped_docs.cogroup(word_counts.groupBy("block")).applyInArrow(
        count_ngrams, MESSAGES
    )
    ngram_counts = partitioner.answers(requests).withColumn("of_words", F.lit(False))
    counts = word_counts.withColumn("of_words", F.lit(True)).union(ngram_counts)
    return grouped_docs.cogroup(counts.groupBy("block")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )


def _dictionary_encode_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, Tokens]:
    """Return the sorted distinct word hashes and the texts encoded as indices into them."""
    tokens = words(texts)
    encoded = pc.dictionary_encode(tokens.hashes)
    word_hashes, indices = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return word_hashes, Tokens(indices.take(encoded.indices.to_numpy()), tokens.offsets)


def _extract_ngram_occurrences(
    block: pa.Table, responses: pa.Table, partitioner: BlockPartitioner, order: int
) -> _NgramOccurrences:
    """Extract a block's n-grams using the shared vocabulary.

    ``responses`` holds each in-vocabulary word's count across all targets and its rank within its
    key range.
    """
    rows, is_target = unpack_block_rows(block)
    word_hashes, encoded = _dictionary_encode_words(rows["text"])
    target_counts, ranks = totals(responses, measures=2)
    token_ids = _UNKNOWN_WORD + (target_counts > 0) * (
        1 + ranks * partitioner.size + partitioner.ranges_of(word_hashes)
    )
    target_token_counts = target_counts[encoded.hashes[is_target.repeat(encoded.sizes)]]
    partial_vocab_size = float((1 / target_token_counts[target_token_counts > 0]).sum())
    keys = ngram_keys(encoded, token_ids, order)
    return _NgramOccurrences(
        rows["doc_id"], is_target, encoded.sizes + 1, encoded, keys, partial_vocab_size
    )


def _count_block_ngrams(
    occurrences: _NgramOccurrences,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's sorted distinct keys with their target and background counts."""
    in_target = occurrences.is_target.repeat(occurrences.lengths)
    keys, background_counts = np.unique(occurrences.keys, return_counts=True)
    target_keys, target_counts = np.unique(
        occurrences.keys.compress(in_target, axis=1), return_counts=True
    )
    counts = np.array([np.zeros_like(background_counts), background_counts])
    counts[0, np.searchsorted(keys, target_keys)] = target_counts
    token_counts = [in_target.sum(), len(in_target)]
    vocab_counts = [round(occurrences.vocabulary * _ONE_WORD), 0]
    return np.hstack([_EMPTY_KEY, keys, _VOCABULARY_KEY]), np.column_stack(
        [token_counts, counts, vocab_counts]
    )


def _places(occurrences: _NgramOccurrences) -> list[np.ndarray]:
    """For each order, return each token's index into the keys from :func:`_count_block_ngrams`."""
    # A word's unigram key does not depend on its position, so only one per word needs sorting.
    word_indices = np.insert(
        occurrences.written.hashes + 1, occurrences.written.offsets[1:], 0
    )
    unigrams = np.empty(word_indices.max(initial=-1) + 1, np.uint64)
    unigrams[word_indices] = occurrences.keys[0]
    key_indices = (
        1
        + np.unique(
            np.concatenate([unigrams, *occurrences.keys[1:]]), return_inverse=True
        )[1]
    )
    return [
        key_indices[word_indices],
        *key_indices[len(unigrams) :].reshape(occurrences.keys[1:].shape),
    ]


def _count_within_documents(key_indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each token, count the tokens in its document that have the same key index."""
    n_tokens = len(key_indices)
    doc_indices = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    # Sorting these packed integers is several times faster than a stable argsort of the indices.
    key_indices, positions = np.divmod(
        np.sort(key_indices * n_tokens + np.arange(n_tokens)), n_tokens
    )
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(key_indices, doc_indices[positions])),
        append=n_tokens,
    )
    counts = np.empty(n_tokens, np.int32)
    counts[positions] = run_lengths.repeat(run_lengths)
    return counts


def _score_texts(
    occurrences: _NgramOccurrences,
    counts: np.ndarray,
    order: int,
    smoothing: float,
    vocab_size: int,
) -> pa.Table:
    lengths = occurrences.lengths
    ends = lengths.cumsum()
    starts = ends - lengths
    key_indices = _places(occurrences)
    in_doc_counts = [_count_within_documents(row, lengths) for row in key_indices]

    def compute_losses(
        model_counts: np.ndarray, in_training_set: np.ndarray
    ) -> np.ndarray:
        leave_out_mask = in_training_set.repeat(lengths)
        counts_by_order = [
            model_counts.take(key_indices[n]) - in_doc_counts[n] * leave_out_mask
            for n in range(order)
        ]
        context_counts = np.repeat(model_counts[0] - lengths * in_training_set, lengths)
        probability = 1 / vocab_size
        for ngram_counts in counts_by_order:
            probability = (ngram_counts + smoothing * probability) / (
                context_counts + smoothing
            )
            # Each n-gram is the next token's context. Start- and end-of-text counts are equal.
            context_counts = np.roll(ngram_counts, 1)
            context_counts[starts] = counts_by_order[0][ends - 1]
        return -np.log2(probability)

    target_loss = compute_losses(counts[0], occurrences.is_target)
    background_loss = compute_losses(counts[1], np.ones_like(occurrences.is_target))
    per_token = {
        "target_loss": target_loss,
        "background_loss": background_loss,
        "score": target_loss - background_loss,
    }
    means = {
        name: np.add.reduceat(bits, starts) / lengths
        for name, bits in per_token.items()
    }
    return pa.table({"doc_id": occurrences.doc_ids, "n_tokens": lengths} | means)
