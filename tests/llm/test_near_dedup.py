"""Tests for near-duplicate detection with weighted MinHash."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelwise.llm import corpus_counts, near_dedup, queries
from reelwise.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from reelwise.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpus import (
    DOCS_SCHEMA,
    find_connected_components,
    replace_words,
    tokenize_words,
    make_random_text,
    shingle_counts,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force(docs):
    counts = {text: shingle_counts(tokenize_words(text)) for _, text in docs}
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    weights = {
        text: {
            key: n * (2 - math.log(doc_frequency[key], len(counts) + 1))
            for key, n in shingles.items()
        }
        for text, shingles in counts.items()
    }

    def is_similar(left, right):
        overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
        return overlap and overlap >= 0.8 * (
            sum(left.values()) + sum(right.values()) - overlap
        )

    edges = [
        (left_id, right_id)
        for (left_id, left_text), (right_id, right_text) in itertools.combinations(
            docs, 2
        )
        if left_text == right_text
        or is_similar(weights[left_text], weights[right_text])
    ]
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in find_connected_components(dict(docs), edges).items()
    ]


@pytest.mark.parametrize("size", [3, 600])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(2**64, size=size, dtype=np.uint64)
    left_weights, right_weights = rng.uniform(0.2, 5, (2, size))
    sampler = WeightedMinHashSampler(bands=4000, rows=1)
    collisions = sampler.samples(elements, left_weights) == sampler.samples(
        elements[1:], right_weights[1:]
    )
    right_weights[0] = 0
    expected = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert collisions.mean() == pytest.approx(expected, abs=0.025)


def test_query_matches_brute_force(spark, small_tables):
    docs = collect_tuples(
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(queries.near_duplicates(spark, small_tables), brute_force(docs))


def test_clusters_near_similarity_threshold_match_brute_force(
    frame, monkeypatch, no_broadcast
):
    monkeypatch.setattr(near_dedup, "_FIRST_PIVOTS", 8)
    monkeypatch.setattr(corpus_counts, "MAX_FAN_OUT", 4)
    rng = random.Random(0)
    texts = [make_random_text("origin", 200)]
    for i in range(150):
        positions = rng.sample(range(200), rng.randint(0, 6))
        texts.append(replace_words(rng.choice(texts), *positions, word=f"edit{i}x"))
    texts += [make_random_text(n, 50) + " again and again" * 40 for n in range(3)]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force(docs)
    assert 10 < sum(is_representative for *_, is_representative in expected) < 100
    assert_same_rows(
        cluster_near_duplicates(frame(docs, DOCS_SCHEMA), block_bytes=2**14), expected
    )


def test_handles_edge_cases_and_column_name_collisions(frame):
    long_text = make_random_text("long", 60_000)
    retained_docs = [
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, "two words"),
        (7, "two"),
        (8, long_text),
        (None, long_text),
    ]
    retained_docs.append(
        (
            10,
            f"{long_text[: len(long_text) // 2]} {make_random_text('another end', 30_000)}",
        )
    )
    duplicate_docs = [
        (2, ""),
        (6, "Two, WORDS!"),
        (7, "two"),
        (9, replace_words(long_text, 0, 500, 59_999)),
    ]
    docs_df = frame(
        [(*doc, 1, 2) for doc in retained_docs + duplicate_docs],
        f"{DOCS_SCHEMA}, key int, kept int",
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*doc, 1, 2) for doc in retained_docs]
    )


def test_empty_input(frame):
    assert collect_tuples(cluster_near_duplicates(frame([], DOCS_SCHEMA))) == []
