"""Tests for cross-entropy difference scoring."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelwise.llm import corpus_counts, lm_scoring, queries
from reelwise.llm.arrays import sizes_to_offsets
from reelwise.llm.lm_scoring import cross_entropy_difference
from reelwise.llm.ngram_keys import FIRST_TOKEN_ID, ngram_keys
from reelwise.llm.words import Tokens
from tests.llm.corpus import DOCS_SCHEMA, tokenize_words, make_random_text
from tests.support import assert_same_rows, physical_plan, collect_tuples


def brute_force(docs, target_ids, order):
    word_counts = Counter(
        word
        for doc_id, text in docs
        if doc_id in target_ids
        for word in tokenize_words(text)
    )
    vocab = {word for word, count in word_counts.items() if count >= 2}

    def token_ngrams(text):
        """Return each token's (context, token) pairs, one per n-gram order."""
        tokens = (
            ["<s>"] * order
            + [w if w in vocab else "?" for w in tokenize_words(text)]
            + ["</s>"]
        )
        return [
            [(tuple(tokens[i - n : i]), tokens[i]) for n in range(order)]
            for i in range(order, len(tokens))
        ]

    def count_ngrams(texts):
        pairs = [
            pair for text in texts for ngrams in token_ngrams(text) for pair in ngrams
        ]
        return Counter(pairs + [context for context, _ in pairs])

    def cross_entropy(text, counts, excluded_counts):
        bits = []
        for ngrams in token_ngrams(text):
            probability = 1 / (len(vocab) + 2)
            for pair in ngrams:
                ngram_count, context_count = (
                    counts[key] - excluded_counts[key] for key in (pair, pair[0])
                )
                probability = (ngram_count + 100 * probability) / (context_count + 100)
            bits.append(-math.log2(probability))
        return fmean(bits)

    target_counts = count_ngrams(text for doc_id, text in docs if doc_id in target_ids)
    background_counts = count_ngrams(text for _, text in docs)
    for doc_id, text in docs:
        doc_counts = count_ngrams([text])
        losses = cross_entropy(
            text, target_counts, doc_counts if doc_id in target_ids else Counter()
        ), cross_entropy(text, background_counts, doc_counts)
        yield doc_id, len(tokenize_words(text)) + 1, *losses, losses[0] - losses[1]


@pytest.mark.parametrize("order", [1, 2, 3, 5, 70])
def test_keys_map_one_to_one_to_ngrams(order):
    token_ids = np.array(
        [2, 3, 3, 4, 4095, 4096, 2**21 - 1, 2**21, 2**31 - 1, 2**31, 2**40]
    )
    rng = np.random.default_rng(order)
    texts = [rng.integers(len(token_ids), size=size) for size in (0, 1, 3000, 0, 2)]
    tokens = Tokens(
        np.concatenate(texts), sizes_to_offsets([len(text) for text in texts])
    )
    padded_texts = [
        [None] * order + token_ids[text].tolist() + [None] for text in texts
    ]
    ngrams = [
        tuple(text[i - context_size : i + 1])
        for context_size in range(order)
        for text in padded_texts
        for i in range(order, len(text))
    ]
    keys = ngram_keys(tokens, token_ids, order).ravel().tolist()
    assert (
        len(set(zip(ngrams, keys, strict=True))) == len(set(ngrams)) == len(set(keys))
    )
    assert not {0, 2**64 - 1} & set(keys)


def test_keys_are_compact_and_evenly_partitioned_under_word_skew():
    word_indices = np.random.default_rng(0).integers(60_000, size=300_000)
    word_indices[::3] = 0
    tokens = Tokens(word_indices, sizes_to_offsets([len(word_indices)]))
    keys = np.unique(ngram_keys(tokens, FIRST_TOKEN_ID + np.arange(60_000), 2))
    assert not (keys % 2**32).any()
    keys_per_range = np.bincount(
        corpus_counts.BlockPartitioner(200, 1).ranges_of(keys), minlength=200
    )
    assert keys_per_range.max() < 1.2 * keys_per_range.mean()


def test_query_matches_brute_force(spark, small_tables):
    docs = collect_tuples(
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
    )
    labels = collect_tuples(pq.read_table(f"{small_tables}/labels.parquet"))
    target_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    result = queries.language_model_scores(spark, small_tables)
    assert_same_rows(result, list(brute_force(docs, target_ids, 2)))


def test_edge_cases_match_brute_force_and_in_domain_texts_score_lowest(
    frame, monkeypatch
):
    monkeypatch.setattr(corpus_counts, "MAX_FAN_OUT", 3)
    docs = [
        (n, f"{make_random_text(n % 2, 30)} {make_random_text(n, 5)}")
        for n in range(10, 40)
    ]
    docs += [
        (1, None),
        (2, ""),
        (None, "no id"),
        docs[0],
        (3, f"{make_random_text('long', 500)} " * 40),
    ]
    target_rows = [(n,) for n in (None, 1, 10, 10, 12, 14, 16, 999)]
    docs_df = frame(
        [(*doc, 1, 2) for doc in docs], f"{DOCS_SCHEMA}, key int, score int"
    )
    actual = collect_tuples(
        cross_entropy_difference(docs_df, frame(target_rows, "doc_id long"), order=3)
    )
    assert_same_rows(actual, list(brute_force(docs, {1, 10, 12, 14, 16}, 3)))
    scores = {row[0]: row[-1] for row in actual}
    assert max(scores[n] for n in range(20, 40, 2)) < min(
        scores[n] for n in range(21, 40, 2)
    )


@pytest.mark.parametrize("docs", [[], [(1, "some words"), (2, "more")]])
def test_without_targets(frame, docs):
    result = cross_entropy_difference(
        frame(docs, DOCS_SCHEMA), frame([], "doc_id long")
    )
    assert_same_rows(result, list(brute_force(docs, set(), 2)))


@pytest.mark.parametrize("order", [1, 2])
def test_handles_texts_without_words_duplicates_and_target_only_blocks(frame, order):
    docs = [(1, None), (1, None), (2, ""), (3, "?!"), (None, None), (None, "b a b")]
    docs += [(4, "a a a b a"), (4, "a a a b a"), (4, "b c"), (5, "a")]
    target_ids = {1, 4, *range(100, 200)}
    targets_df = frame([(doc_id,) for doc_id in target_ids], "doc_id long")
    result = cross_entropy_difference(frame(docs, DOCS_SCHEMA), targets_df, order)
    assert_same_rows(result, list(brute_force(docs, target_ids, order)))


def test_block_is_counted_and_scored_with_one_token_argsort(monkeypatch):
    original_unique, sorted_sizes = np.unique, []

    def spy_unique(values, **kwargs):
        if kwargs.get("return_inverse"):
            sorted_sizes.append(np.size(values))
        return original_unique(values, **kwargs)

    docs = [(n, f"{make_random_text(n % 3, 20)} " * 100) for n in range(6)]
    rows = [
        {"doc_id": doc_id, "text": text, "key": doc_id, "is_mark": False}
        for doc_id, text in docs
    ]
    block = pa.Table.from_pylist([row | {"block": 0} for row in rows])
    num_distinct_words = len(
        {word for _, text in docs for word in tokenize_words(text)}
    )
    partitioner = corpus_counts.BlockPartitioner(2, 1)
    oov_counts = partitioner.requests(
        block,
        np.zeros(num_distinct_words, np.uint64),
        np.zeros((2, num_distinct_words), int),
    )
    monkeypatch.setattr(np, "unique", spy_unique)

    occurrences = lm_scoring._extract_ngram_occurrences(
        block, oov_counts, partitioner, 2
    )
    assert sum(sorted_sizes) == num_distinct_words
    scores = lm_scoring._score_texts(
        occurrences, lm_scoring._count_block_ngrams(occurrences)[1], 2, 100.0, 2
    )
    assert sum(sorted_sizes) < 1.1 * occurrences.lengths.sum()
    assert_same_rows(scores, list(brute_force(docs, set(), 2)))


def test_word_and_ngram_counts_are_each_aggregated_once(frame):
    docs = [(1, "a b a"), (1, "a b a"), (2, None), (None, "b c")]
    result = cross_entropy_difference(
        frame(docs, DOCS_SCHEMA), frame([(1,)], "doc_id long")
    )
    assert_same_rows(result.collect(), list(brute_force(docs, {1}, 2)))
    assert (
        physical_plan(result)
        .partition("== Initial Plan ==")[0]
        .count("reply_with_sums")
        == 2
    )
