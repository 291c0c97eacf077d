"""Tests for near-duplicate detection on embeddings."""

import numpy as np

from reelwise.llm import queries
from reelwise.llm.embedding_dedup import LshConfig, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components
from tests.support import assert_same_rows, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(vectors, labels):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]


def make_vector_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def test_clusters_larger_than_window_and_tile_match_brute_force(frame, no_broadcast):
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(103, 32)), [200, 30, 5, *[2] * 100], axis=0)
    vectors = (centroids + rng.normal(0, 0.04, centroids.shape)).astype(np.float32)
    vectors[:40] = vectors[0]
    vectors = rng.permutation(vectors)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    df = frame(make_vector_rows(vectors, labels), VECTORS_SCHEMA)
    result = find_near_duplicate_vectors(df, passes=LshConfig(window=4, tile_rows=50))
    assert_same_rows(result, brute_force(vectors, labels))


def test_high_recall_at_threshold_and_no_matches_below(frame):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0]
    cosines = np.tile([0.9801, 0.9799], 1000)[:, None]
    rotated = bases[..., 0] * cosines + bases[..., 1] * np.sqrt(1 - cosines**2)
    vectors = np.concatenate([bases[..., 0], 3 * rotated]).astype(np.float32)
    result = find_near_duplicate_vectors(
        frame(make_vector_rows(vectors, np.zeros(4000, int)), VECTORS_SCHEMA)
    )
    matched_rows = [row for row in collect_tuples(result) if row[1]]
    assert all(
        n % 2 == 0 and (degree, root) == (1, n % 2000)
        for n, degree, root, _ in matched_rows
    )
    assert len(matched_rows) >= 0.995 * 2000


def test_handles_edge_cases_and_column_name_collisions(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    singletons += [(23, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        *[(32, [1e-40, 2e-40], 1)] * 2,
    ]
    df = frame(
        [(*row, 1, 2) for row in singletons + duplicates],
        f"{VECTORS_SCHEMA}, node int, kept int",
    )
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert_same_rows(find_near_duplicate_vectors(df), expected)
    assert collect_tuples(find_near_duplicate_vectors(frame([], VECTORS_SCHEMA))) == []


def test_query_matches_brute_force(spark, small_tables):
    embeddings = spark.read.parquet(f"{small_tables}/embeddings.parquet").orderBy(
        "vec_id"
    )
    ids, vectors, labels = zip(*collect_tuples(embeddings))
    reference_rows = brute_force(np.array(vectors), np.array(labels))
    expected = [
        (ids[n], degree, ids[root], is_canonical)
        for n, degree, root, is_canonical in reference_rows
    ]
    assert_same_rows(queries.embedding_duplicates(spark, small_tables), expected)
