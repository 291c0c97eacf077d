"""Top-k inner product search within one task: batches of users against one shard of movies.

A shard is partitioned into cells of similar vectors. Scores in a cell have the upper bound
``user . centroid + |user| * radius``, so a cell is pruned when its bound is below the user's current
k-th best score. Memory scales with the batch and one cell, never with users times movies.

A batch has the columns ``user_id``, ``features`` (empty if the user has no vector), ``seen`` (the
shard's movies to exclude) and ``floor`` (the minimum score to return).

For unit vectors, the highest scores belong to the nearest neighbors. ``SpatialPartitioner`` and
``find_nearest_neighbors`` use this to search only the regions near a query vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CELL_SIZE = 256

# Matrix products do not guarantee a summation order, so they only select candidates, within this
# relative tolerance. Candidates are rescored with a left-to-right sum so equal vectors always tie.
MARGIN = 1e-9
_COSINE_MARGIN = 1e-12
_ROWS_AT_ONCE = 1024

LISTS_SCHEMA = "user_id bigint, entries array<struct<movie_id: bigint, score: double>>"

_LISTS_COLUMNS = ["user_id", "entries"]
_NO_ENTRIES = pa.array([], pa.struct({"movie_id": pa.int64(), "score": pa.float64()}))


def feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``features`` column to a float64 matrix. Requires at least one row."""
    return (
        pc.list_flatten(rows["features"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


def _partition_into_cells(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Recursively bisect ``rows`` along their principal axis into cells of at most ``CELL_SIZE``."""
    if len(rows) <= CELL_SIZE:
        return [rows]
    centered = points[rows] - points[rows].mean(axis=0)
    principal_axis = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
    halves = np.array_split(rows[np.argsort(centered @ principal_axis, stable=True)], 2)
    return [cell for half in halves for cell in _partition_into_cells(points, half)]


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors that precede each vector."""
    order = np.lexsort(vectors.T)
    positions = np.arange(len(vectors))
    is_group_start = np.diff(vectors[order], axis=0, prepend=np.inf).any(axis=1)
    duplicate_counts = np.empty_like(order)
    duplicate_counts[order] = positions - np.maximum.accumulate(
        positions * is_group_start
    )
    return duplicate_counts


def _shortlist(
    rough: np.ndarray, bars: np.ndarray, margins: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` finite scores that also meet its threshold.

    ``rough`` holds approximate scores, ``bars`` the row thresholds and ``margins`` the tolerances.
    """
    active_rows = np.flatnonzero(rough.max(axis=1) >= bars)
    rough, kth = rough[active_rows], max(rough.shape[1] - k, 0)
    cutoffs = np.maximum(
        bars[active_rows], np.partition(rough, kth)[:, kth] - margins[active_rows]
    )
    rows, slots = np.nonzero(rough >= np.nan_to_num(cutoffs)[:, None])
    return active_rows[rows], slots


class _TopKBuffer(NamedTuple):
    """Each user's top-k movie indices in the shard and their scores, in descending score order."""

    movies: np.ndarray
    scores: np.ndarray

    def offer(self, users: np.ndarray, movies: np.ndarray, scores: np.ndarray) -> None:
        """Merge in ``(user, movie, score)`` candidates, keeping each user's top k."""
        k = self.scores.shape[1]
        affected_users = np.unique(users)
        users = np.concatenate([affected_users.repeat(k), users])
        movies = np.concatenate([self.movies[affected_users].ravel(), movies])
        scores = np.concatenate([self.scores[affected_users].ravel(), scores])
        order = np.lexsort((movies, -scores, users))
        top_idx = order[
            np.searchsorted(users[order], affected_users)[:, None] + np.arange(k)
        ]
        self.movies[affected_users], self.scores[affected_users] = (
            movies[top_idx],
            scores[top_idx],
        )

    def entries(self, ids: np.ndarray) -> pa.ListArray:
        """Return each user's results, mapping indices to ``ids`` and dropping sentinel entries."""
        is_valid = self.movies < len(ids)
        entries = pa.StructArray.from_arrays(
            [ids[self.movies[is_valid]], self.scores[is_valid]], ["movie_id", "score"]
        )
        offsets = np.concatenate([[0], is_valid.sum(axis=1).cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, entries)


class IndexShard:
    """A search index over a non-empty shard of movies, tuned on representative ``sample_users``.

    Only that sample determines the cells, their scan order and the extra pruning for a ``recall``
    below 1, so a user's results do not depend on the other users in the batch.
    """

    def __init__(
        self, movies: pa.Table, sample_users: pa.RecordBatch, recall: float = 1.0
    ):
        movies = movies.sort_by("movie_id")
        self.ids = movies["movie_id"].to_numpy()
        self.vectors = feature_matrix(movies)
        self.longest = np.linalg.norm(self.vectors, axis=1).max()
        self.earlier_copies = _count_prior_duplicates(self.vectors)

        # Scaling movies and inversely scaling users along the same axes preserves all scores.
        # Weighting the axes where the users' second moment is largest gives much tighter bounds.
        users = feature_matrix(sample_users)
        eigenvalues, axes = np.linalg.eigh(users.T @ users)
        scale = np.sqrt(eigenvalues / (eigenvalues.max() or 1.0) + 1e-3)
        points = self.vectors @ (axes * scale)
        self.shrink = axes / scale

        self.cells = _partition_into_cells(points, np.arange(len(movies)))
        self.centres = np.array(
            [self.vectors[cell].mean(axis=0) for cell in self.cells]
        )
        self.radii = np.empty(len(self.cells))
        self.cell_of, self.slot_of = np.empty((2, len(movies)), dtype=np.int64)
        for cell_id, cell in enumerate(self.cells):
            centered = points[cell] - points[cell].mean(axis=0)
            self.radii[cell_id] = np.linalg.norm(centered, axis=1).max()
            self.cell_of[cell], self.slot_of[cell] = cell_id, np.arange(len(cell))
        self.order = np.argsort(-self.centres @ users.mean(axis=0), stable=True)
        self.reach = cache(partial(self._reach_for, recall, sample_users))

    def recommend(self, users: pa.RecordBatch, k: int) -> pa.ListArray:
        """Return each user's top ``k`` movies that are not ``seen`` and score at least ``floor``."""
        return self._search(users, k, self.reach(k)).entries(self.ids)

    def _search(self, users: pa.RecordBatch, k: int, reach: float) -> _TopKBuffer:
        """Scan the cells in descending order of expected score, scaling their radii by ``reach``."""
        vectors = feature_matrix(users)
        seen_counts = users["seen"].value_lengths().fill_null(0).to_numpy()
        seen = self._seen_by_cell(users["seen"].flatten().to_numpy(), seen_counts)
        norms = np.linalg.norm(vectors @ self.shrink, axis=1)
        margins = MARGIN * self.longest * np.linalg.norm(vectors, axis=1)
        # Initialize the buffer with sentinel entries that have the minimum score and sort last in ties.
        min_scores = users["floor"].to_numpy()[:, None].repeat(k, axis=1)
        top_k = _TopKBuffer(np.full(min_scores.shape, len(self.ids)), min_scores)

        for cell_id in self.order:
            cell = self.cells[cell_id]
            thresholds = top_k.scores[:, -1] - margins
            is_active = (
                vectors @ self.centres[cell_id] + reach * self.radii[cell_id] * norms
                >= thresholds
            )
            # Ties are broken by lowest id, so a movie with enough earlier duplicates cannot enter
            # the top k. For a zero user vector, all movies tie.
            prior_ties = np.where(
                norms > 0, self.earlier_copies[cell].min(), cell.min()
            )
            is_active &= prior_ties < k + seen_counts
            active_users = np.flatnonzero(is_active)
            if not len(active_users):
                continue
            approx_scores = vectors[active_users] @ self.vectors[cell].T
            seen_users, seen_slots = seen[cell_id]
            seen_mask = is_active[seen_users]
            approx_scores[
                np.searchsorted(active_users, seen_users[seen_mask]),
                seen_slots[seen_mask],
            ] = -np.inf
            rows, slots = _shortlist(
                approx_scores, thresholds[active_users], margins[active_users], k
            )
            user_idx = active_users[rows]
            movie_idx = cell[slots]
            top_k.offer(
                user_idx,
                movie_idx,
                (vectors[user_idx] * self.vectors[movie_idx]).cumsum(axis=1)[:, -1],
            )
        return top_k

    def _seen_by_cell(self, ids: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Group seen movies by cell, as pairs of user index and the movie's slot in that cell."""
        user_idx = np.arange(len(counts)).repeat(counts)
        movie_idx = np.searchsorted(self.ids, ids)
        cell_ids = self.cell_of[movie_idx]
        pairs = np.array([user_idx, self.slot_of[movie_idx]])[:, np.argsort(cell_ids)]
        return np.split(
            pairs,
            np.bincount(cell_ids, minlength=len(self.cells)).cumsum()[:-1],
            axis=1,
        )

    def _reach_for(self, recall: float, sample_users: pa.RecordBatch, k: int) -> float:
        """Calibrate the radius scale factor that achieves ``recall`` on the sample's exact top k."""
        if recall >= 1:
            return 1.0
        exact = self._search(sample_users, k, reach=1.0)
        vectors = feature_matrix(sample_users)
        user_idx, ranks = np.nonzero(exact.movies < len(self.ids))
        cell_ids = self.cell_of[exact.movies[user_idx, ranks]]
        score_gaps = exact.scores[user_idx, -1] - (
            vectors[user_idx] * self.centres[cell_ids]
        ).sum(axis=1)
        max_gains = self.radii[cell_ids] * np.linalg.norm(
            vectors[user_idx] @ self.shrink, axis=1
        )
        min_scales = np.divide(
            score_gaps, max_gains, out=np.zeros(len(score_gaps)), where=max_gains > 0
        ).clip(0, 1)
        return (
            float(np.quantile(min_scales, recall, method="higher"))
            if len(min_scales)
            else 1.0
        )


def search(
    batches: Iterable[pa.RecordBatch],
    movies: pa.Table,
    k: int,
    recall: float = 1.0,
    sample_users: pa.RecordBatch | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top-k ``entries``, empty if the user has no vector or there are no movies.

    A ``recall`` below 1 requires the same ``sample_users`` in all tasks. Exact search works with
    any sample.
    """
    shard = None
    for batch in batches:
        searchable = (batch["features"].value_lengths().to_numpy() > 0) & (
            len(movies) > 0
        )
        users = batch.filter(searchable)
        skipped_ids = batch["user_id"].filter(~searchable)
        if len(users):
            shard = shard or IndexShard(movies, sample_users or users, recall)
            entries = shard.recommend(users, k)
            yield pa.record_batch({"user_id": users["user_id"], "entries": entries})
        if len(skipped_ids):
            entries = pa.ListArray.from_arrays(
                np.zeros(len(skipped_ids) + 1, np.int32), _NO_ENTRIES
            )
            yield pa.record_batch({"user_id": skipped_ids, "entries": entries})


class _SplitNode(NamedTuple):
    """A k-d tree node spanning ``low`` to ``high`` on ``axis``, split at ``middle`` into ``sides``."""

    axis: int
    low: float
    middle: float
    high: float
    sides: tuple


class SpatialPartitioner:
    """A k-d tree that partitions the space into ``count`` regions with equal shares of ``vectors``.

    For unit vectors, the squared distance is ``2 - 2 * cosine``, so the distance to a region's
    boundary gives an upper bound on the cosine similarity of any vector inside it.
    """

    def __init__(self, vectors: np.ndarray, count: int):
        centered = vectors - vectors.mean(axis=0)
        self._axes = np.linalg.eigh(centered.T @ centered).eigenvectors.T
        self.members: list[np.ndarray] = []
        points = self._axes @ vectors.T

        def build_tree(
            rows: np.ndarray, num_regions: int, bounds: dict
        ) -> _SplitNode | int:
            if num_regions == 1:
                self.members.append(rows)
                return len(self.members) - 1
            axis = points[:, rows].var(axis=1).argmax()
            rows = rows[np.argsort(points[axis, rows])]
            left_rows, right_rows = np.split(
                rows, [len(rows) * (num_regions // 2) // num_regions]
            )
            (low, high), split_value = (
                bounds.get(axis, (-np.inf, np.inf)),
                points[axis, right_rows[0]],
            )
            children = (
                build_tree(
                    left_rows, num_regions // 2, bounds | {axis: (low, split_value)}
                ),
                build_tree(
                    right_rows,
                    num_regions - num_regions // 2,
                    bounds | {axis: (split_value, high)},
                ),
            )
            return _SplitNode(axis, low, split_value, high, children)

        self._root = build_tree(np.arange(len(vectors)), min(count, len(vectors)), {})

    def visits(
        self, vectors: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield region ids with the row indices of the unit vectors that need to search them.

        Each row gets its own region first, then any region where it could reach its minimum score.
        The caller may raise ``min_scores`` in place during iteration.
        """
        points = self._axes @ vectors.T

        def traverse_neighboring(
            node: _SplitNode | int, rows: np.ndarray, sq_distances: np.ndarray
        ) -> Iterator:
            is_active = 1 - sq_distances / 2 >= min_scores[rows] - _COSINE_MARGIN
            rows = rows[is_active]
            sq_distances = sq_distances[is_active]
            if len(rows) and isinstance(node, int):
                yield node, rows
            elif len(rows):
                coords = points[node.axis, rows]
                other_axes_sq = (
                    sq_distances - (coords - coords.clip(node.low, node.high)) ** 2
                )
                for child, bounds in zip(
                    node.sides, [(node.low, node.middle), (node.middle, node.high)]
                ):
                    yield from traverse_neighboring(
                        child,
                        rows,
                        other_axes_sq + (coords - coords.clip(*bounds)) ** 2,
                    )

        def traverse_containing(node: _SplitNode | int, rows: np.ndarray) -> Iterator:
            if len(rows) and isinstance(node, int):
                yield node, rows
            elif len(rows):
                split_offsets = points[node.axis, rows] - node.middle
                for child, is_inside in zip(
                    node.sides, [split_offsets < 0, split_offsets >= 0]
                ):
                    yield from traverse_containing(child, rows[is_inside])
                for child, is_outside in zip(
                    node.sides, [split_offsets >= 0, split_offsets < 0]
                ):
                    yield from traverse_neighboring(
                        child, rows[is_outside], split_offsets[is_outside] ** 2
                    )

        return traverse_containing(self._root, np.arange(len(vectors)))

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each row once per region it needs to search, adding the id as ``region``."""
        for batch in filter(len, batches):
            region_ids, rows = zip(
                *self.visits(feature_matrix(batch), batch["floor"].to_numpy())
            )
            row_regions = np.repeat(region_ids, list(map(len, rows)))
            yield batch.take(np.concatenate(rows)).append_column(
                "region", pa.array(row_regions)
            )


def find_nearest_neighbors(queries: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` ``entries`` by cosine similarity, at or above its ``floor``.

    All vectors must be unit length. Each query is itself a movie, with its id in ``user_id``, and
    is excluded from its own results.
    """
    if not len(queries) or not len(movies):
        empty_entries = pa.ListArray.from_arrays([0], _NO_ENTRIES)
        return pa.table([pa.array([], pa.int64()), empty_entries], _LISTS_COLUMNS)
    movies = movies.sort_by("movie_id")
    ids = movies["movie_id"].to_numpy()
    vectors = feature_matrix(movies)
    query_ids = queries["user_id"].to_numpy()
    query_vectors = feature_matrix(queries)
    min_scores = queries["floor"].to_numpy()[:, None].repeat(k, axis=1)
    top_k = _TopKBuffer(np.full(min_scores.shape, len(ids)), min_scores)
    partitioner = SpatialPartitioner(vectors, -(-len(ids) // CELL_SIZE))
    margins = np.full(len(query_vectors), _COSINE_MARGIN)

    for region_id, rows in partitioner.visits(query_vectors, top_k.scores[:, -1]):
        members = partitioner.members[region_id]
        for chunk in np.split(rows, range(_ROWS_AT_ONCE, len(rows), _ROWS_AT_ONCE)):
            thresholds = top_k.scores[chunk, -1] - _COSINE_MARGIN
            match_rows, slots = _shortlist(
                query_vectors[chunk] @ vectors[members].T,
                thresholds,
                margins[chunk],
                k + 1,
            )
            not_self = query_ids[chunk[match_rows]] != ids[members[slots]]
            if not_self.any():
                query_idx = chunk[match_rows[not_self]]
                movie_idx = members[slots[not_self]]
                top_k.offer(
                    query_idx,
                    movie_idx,
                    (query_vectors[query_idx] * vectors[movie_idx]).cumsum(axis=1)[
                        :, -1
                    ],
                )
    return pa.table([query_ids, top_k.entries(ids)], _LISTS_COLUMNS)
