"""Near-duplicate vector detection with sorted random-projection LSH (Charikar, 2002).

Each pass sorts the vectors by the signs of its own random projections, which places similar vectors
close together, and compares each vector with a window of its neighbours. A large cluster of similar
vectors would overflow any fixed window, so all vectors in the same bucket (sharing a long prefix of
sign bits) are also compared, in tiles of bounded size. Each such pair is counted in the first pass
in which it shares a bucket, so the pairs within a bucket are never materialized as rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import columns_to_numpy
from reelwise.llm.components import connected_components, local_connected_components
from reelwise.llm.frames import cast_id_to_long, store
from reelwise.operators.ranking import add_row_index
from reelwise.scratch import drop_materialized

_KEY_BITS = 63
_LINKS_SCHEMA = "node long, partner long, n_links long, may_repeat boolean"
# Cosines this close to the threshold are recomputed in a summation order independent of tile shape.
_COSINE_TOLERANCE = 1e-9


class LshConfig(NamedTuple):
    """LSH search parameters. ``tile_rows`` bounds task memory and does not affect results.

    Vectors at an angle a are compared with a probability of at least
    ``1 - (1 - (1 - a / pi) ** prefix_bits) ** number``, regardless of bucket size: 99.3% at a
    cosine of 0.98 by default. Increase ``prefix_bits`` and ``number`` when a label has far more
    than ``2 ** prefix_bits`` vectors.
    """

    number: int = 16
    window: int = 32
    prefix_bits: int = 20
    tile_rows: int = 512
    seed: int = 0


class _RandomProjections:
    """Random hyperplanes for all passes, generated lazily for each vector dimension."""

    def __init__(self, passes: LshConfig):
        self.passes = passes
        self._planes: dict[int, np.ndarray] = {}

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's sort key for every pass."""
        dim = vectors.shape[1]
        num_passes = self.passes.number
        if dim not in self._planes:
            rng = np.random.default_rng(self.passes.seed)
            self._planes[dim] = np.rint(
                rng.normal(0, 1e3, (dim, num_passes * _KEY_BITS))
            )
        # Integer sums are exact, so the signs are deterministic across tasks.
        signs = np.rint(_rescale_vectors(vectors) * 2**16) @ self._planes[dim] > 0
        return signs.reshape(-1, num_passes, _KEY_BITS) @ (1 << np.arange(_KEY_BITS))


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, passes: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Rows are linked if they have the same ``label`` and ``embedding`` dimension, and their
    double-precision cosine similarity is at least ``threshold``. ``n_links`` counts direct links.
    A component is identified by its minimum id, which is the one kept. Identical vectors, including
    duplicate rows, are always linked.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Different vectors with the same id share their links. Empty
    input produces empty output, and other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    label = F.when(is_valid, F.col("label")).alias("label")
    input_df = vectors.select(cast_id_to_long("vec_id"), label, "embedding")
    distinct_vectors = store(
        input_df.filter("label IS NOT NULL")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("vector", F.monotonically_increasing_id()),
        "vectors",
    )
    links = store(
        _compare_tiles(distinct_vectors, threshold, _RandomProjections(passes)),
        "neighbours",
    )
    deduped_links = links.filter("NOT may_repeat").union(
        links.filter("may_repeat").distinct()
    )
    summary = store(
        distinct_vectors.join(
            deduped_links.groupBy("node").agg(F.sum("n_links").alias("others")),
            "node",
            "left",
        )
        .join(connected_components(links.select("node", "partner")), "node", "left")
        .filter("copies > 1 OR others IS NOT NULL"),
        "linked-vectors",
    )
    drop_materialized(distinct_vectors, links)
    component = F.coalesce("component", "node", "vec_id")
    return input_df.join(summary, ["label", "embedding"], "left").select(
        "vec_id",
        F.expr("nvl(copies - 1, 0) + nvl(others, 0)").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _compare_tiles(
    distinct_vectors: DataFrame, threshold: float, projections: _RandomProjections
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold, projections)

    embeddings = distinct_vectors.select("vector", "node", "copies", "embedding")
    return (
        _tiles(distinct_vectors, projections)
        .join(embeddings, "vector")
        .groupBy("pass", "label", "dimensions", "low", "high")
        .applyInArrow(compare_tile, _LINKS_SCHEMA)
    )


def _tiles(distinct_vectors: DataFrame, projections: _RandomProjections) -> DataFrame:
    """Replicate each ``vector`` and its per-pass ``rank`` to every segment pair that needs it."""
    config = projections.passes

    @F.arrow_udf("array<long>")
    def compute_sort_keys(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        keys = np.empty((len(dims), config.number), np.int64)
        for dim in np.unique(dims):
            row_idx = np.flatnonzero(dims == dim)
            for chunk in np.array_split(row_idx, len(row_idx) // 1024 + 1):
                keys[chunk] = projections.keys(
                    _embeddings_to_matrix(embeddings.take(chunk))
                )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * config.number, keys.ravel()
        )

    keyed = distinct_vectors.select(
        "vector",
        "node",
        "label",
        F.size("embedding").alias("dimensions"),
        F.posexplode(compute_sort_keys("embedding")).alias("pass", "key"),
    )
    group_cols = ["pass", "label", "dimensions"]
    ranked = add_row_index(keyed, [*group_cols, "key", "node"], "rank").withColumns(
        {
            "prefix": F.shiftright("key", _KEY_BITS - config.prefix_bits),
            "segment": F.expr(f"rank DIV {config.tile_rows}"),
        }
    )
    multi_segment_buckets = store(
        ranked.groupBy(*group_cols, "prefix")
        .agg(F.min("segment").alias("first"), F.max("segment").alias("last"))
        .filter("first < last"),
        "crowds",
    )
    candidate_segments = F.sequence(
        F.least(
            "first",
            F.expr(f"greatest(rank - {config.window}, 0) DIV {config.tile_rows}"),
        ),
        F.greatest("last", F.expr(f"(rank + {config.window}) DIV {config.tile_rows}")),
    )
    return (
        ranked.join(multi_segment_buckets, [*group_cols, "prefix"], "left")
        .withColumn("other", F.explode(candidate_segments))
        .withColumns(
            {"low": F.least("segment", "other"), "high": F.greatest("segment", "other")}
        )
        .select("vector", "rank", *group_cols, "low", "high")
    )


def _find_tile_links(
    tile: pa.Table, threshold: float, projections: _RandomProjections
) -> pa.Table:
    """Find the links within one segment, or between two segments, of a pass's sort order.

    Pairs that first share a prefix in this pass are aggregated into a count per node and an edge to
    one node of its component. Pairs that share no prefix in any pass are emitted individually,
    since other passes may produce duplicates of them.
    """
    config = projections.passes
    ranks, nodes, copies = columns_to_numpy(tile, "rank", "node", "copies")
    current_pass, low, high = (
        tile[name][0].as_py() for name in ("pass", "low", "high")
    )
    vectors = _rescale_vectors(_embeddings_to_matrix(tile["embedding"]))
    low_idx, high_idx = (
        np.flatnonzero(ranks // config.tile_rows == segment) for segment in (low, high)
    )
    pairs = _find_similar_pairs(vectors, low_idx, high_idx, threshold)
    left, right = pairs[:, ranks[pairs[0]] < ranks[pairs[1]]]

    prefixes = np.zeros((config.number, len(tile)), np.int64)
    linked = np.union1d(left, right)
    prefixes[:, linked] = projections.keys(vectors[linked]).T >> (
        _KEY_BITS - config.prefix_bits
    )
    first_shared_pass = np.full(len(left), -1)
    for pass_idx in reversed(range(config.number)):
        first_shared_pass[
            prefixes[pass_idx].take(left) == prefixes[pass_idx].take(right)
        ] = pass_idx

    def symmetrize_edges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.append(left[mask], right[mask]), np.append(right[mask], left[mask])

    source, target = symmetrize_edges(first_shared_pass == current_pass)
    members, roots = local_connected_components(source, target)
    counts = np.bincount(source, copies[target], len(tile))[members].astype(np.int64)
    source, target = symmetrize_edges(
        (first_shared_pass < 0) & (ranks[right] - ranks[left] <= config.window)
    )
    return pa.table(
        {
            "node": nodes[np.append(members, source)],
            "partner": nodes[np.append(roots, target)],
            "n_links": np.append(counts, copies[target]),
            "may_repeat": np.repeat([False, True], [len(members), len(source)]),
        }
    )


def _find_similar_pairs(
    vectors: np.ndarray, low_idx: np.ndarray, high_idx: np.ndarray, threshold: float
) -> np.ndarray:
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    cosines = (unit_vectors[low_idx] @ unit_vectors[high_idx].T).ravel()
    candidate_idx = np.flatnonzero(cosines >= threshold - _COSINE_TOLERANCE)
    row, column = np.divmod(candidate_idx, max(len(high_idx), 1))
    pairs = np.array([low_idx[row], high_idx[column]])
    cosines = cosines[candidate_idx]
    near_threshold = cosines < threshold + _COSINE_TOLERANCE
    left, right = pairs[:, near_threshold]
    cosines[near_threshold] = (vectors[left] * vectors[right]).sum(axis=1) / (
        norms[left] * norms[right]
    )
    return pairs[:, cosines >= threshold]


def _embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to a magnitude near 1, so squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
