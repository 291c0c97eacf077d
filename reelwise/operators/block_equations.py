"""Per-block computations for an ALS iteration, with users and movies split into a few large blocks.

Each user block receives the movie vectors it needs once and solves for its user vectors. For a
movie with many ratings in the block, it then sends pre-aggregated products to the movie's ``home``
block. For a movie with few ratings, the aggregates would be larger than the raw ratings, so the
ratings are sent instead, along with the user vectors (once per user and home block).

Rows are shuffled as compressed Arrow batches in the ``parcel`` column, which is far more compact
than shuffling them individually. Each task receives one block's batches, with those flagged
``lead`` first. These list the block's movies and stay in memory; the rest are streamed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from reelwise.operators.normal_equations import (
    LeastSquaresSolver,
    matrix_to_lists,
    lists_to_matrix,
)

PARCELS_SCHEMA = "block int, parcel binary"

_BATCH_MOVIES = 10_000

Batches = Iterable[pa.RecordBatch]


def _serialize_block(block: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    payload = sink.getvalue().to_pybytes()
    return pa.record_batch(
        {"block": pa.array([block], pa.int32()), "parcel": [payload]}
    )


def _deserialize_blocks(
    parcels: Batches, key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the ``key_col`` value and the deserialized batch for each payload."""
    for batch in parcels:
        for key, payload in zip(batch[key_col].to_pylist(), batch["parcel"]):
            yield key, pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def _group_indices_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct block ID with its row indices in ascending order."""
    order = np.argsort(blocks, stable=True)
    block_ids, starts = np.unique(blocks[order], return_index=True)
    return zip(block_ids.tolist(), np.split(order, starts[1:]))


def _read_block(parcels: Batches) -> tuple[pa.Table, Batches] | None:
    """Return a block's movies sorted by ID and its other batches, or None if either is missing."""
    movie_batches = []
    decoded = _deserialize_blocks(parcels, "lead")
    for is_lead, batch in decoded:
        if is_lead:
            movie_batches.append(batch)
        elif movie_batches:
            movies = pa.Table.from_batches(movie_batches).sort_by("movie_id")
            return movies, chain([batch], (next_batch for _, next_batch in decoded))
    return None


def _ratings_to_coo(
    users: pa.RecordBatch, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO arrays (user index, movie index, rating) for the movies in ``ids``."""
    entries = users["ratings"].flatten()
    rated_ids, inverse = np.unique(
        entries.field("movie_id").to_numpy(), return_inverse=True
    )
    movie_idx = np.searchsorted(ids, rated_ids).clip(max=len(ids) - 1)
    is_known = (ids[movie_idx] == rated_ids)[inverse]
    user_idx = np.arange(len(users)).repeat(users["ratings"].value_lengths().to_numpy())
    return (
        user_idx[is_known],
        movie_idx[inverse[is_known]],
        entries.field("rating").to_numpy()[is_known],
    )


def _products(
    solver: LeastSquaresSolver, vectors: np.ndarray, rating: np.ndarray
) -> Iterator[np.ndarray]:
    """Lazily compute each normal-equation product term across all the given ratings."""
    columns = [*vectors.T.copy(), rating]
    return (columns[i] * columns[j] for i, j in solver.pairs)


def _fit_users(
    solver: LeastSquaresSolver, movies: pa.Table, histories: Batches
) -> Iterator[tuple]:
    """Yield IDs, fitted vectors and COO ratings per batch, for users who rated any of ``movies``."""
    movie_ids = movies["movie_id"].to_numpy()
    movie_factors = lists_to_matrix(movies["features"], solver.rank)
    for batch in histories:
        user_idx, movie_idx, rating = _ratings_to_coo(batch, movie_ids)
        starts = np.flatnonzero(np.diff(user_idx, prepend=-1))
        counts = np.diff(starts, append=len(user_idx))
        products = _products(solver, movie_factors.take(movie_idx, axis=0), rating)
        sums = np.array([np.add.reduceat(product, starts) for product in products])
        vectors = solver.solve(sums.T, counts)[0]
        vector_idx = np.arange(len(starts)).repeat(counts)
        yield batch["user_id"].take(
            user_idx[starts]
        ), vectors, vector_idx, movie_idx, rating


class _MovieAccumulator:
    """Accumulates rating counts and normal-equation product sums per movie."""

    def __init__(self, solver: LeastSquaresSolver, movies: pa.Table):
        self.solver, self.movies = solver, movies
        self.counts = np.zeros(len(movies), np.int64)
        self.sums = np.zeros((len(movies), len(solver.pairs)), order="F")

    def add(
        self, movie_idx: np.ndarray, vectors: np.ndarray, rating: np.ndarray
    ) -> None:
        """Accumulate ratings, given the movie index and user vector for each."""
        np.add.at(self.counts, movie_idx, 1)
        for sums, product in zip(self.sums.T, _products(self.solver, vectors, rating)):
            np.add.at(sums, movie_idx, product)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of rated movies with their ``rating_count`` and ``products``."""
        rated_idx = np.flatnonzero(self.counts)
        for start in range(0, len(rated_idx), _BATCH_MOVIES):
            indices = rated_idx[start : start + _BATCH_MOVIES]
            yield from (
                self.movies.take(indices)
                .append_column("rating_count", pa.array(self.counts[indices]))
                .append_column("products", matrix_to_lists(self.sums[indices]))
                .to_batches()
            )


def pack_in_turn(blocks: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Serialize whole batches and assign them to blocks round-robin."""
    for i, batch in enumerate(batches, TaskContext.get().partitionId()):
        yield _serialize_block(i % blocks, batch)


def pack_by_block(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Group each batch by its ``block`` column and serialize each group."""
    for batch in batches:
        for block, indices in _group_indices_by_block(batch["block"].to_numpy()):
            yield _serialize_block(block, batch.drop_columns("block").take(indices))


def count_uses(histories: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the ``block`` and rating count (``uses``) per movie for each serialized user batch."""
    for block, users in _deserialize_blocks(histories, "block"):
        movie_ids = users["ratings"].flatten().field("movie_id").to_numpy()
        rated_ids, counts = np.unique(movie_ids, return_counts=True)
        blocks = np.full(len(rated_ids), block, np.int32)
        yield pa.record_batch({"movie_id": rated_ids, "block": blocks, "uses": counts})


def user_vectors(
    solver: LeastSquaresSolver, parcels: Batches
) -> Iterator[pa.RecordBatch]:
    """Fit vectors for the users in a block who rated at least one of its movies."""
    if block := _read_block(parcels):
        for user_ids, vectors, *_ in _fit_users(solver, *block):
            yield pa.record_batch(
                {"user_id": user_ids, "features": matrix_to_lists(vectors)}
            )


def movie_shares(
    solver: LeastSquaresSolver, most_summed: int, parcels: Batches
) -> Iterator[pa.RecordBatch]:
    """Fit a block's users and emit partial sums or raw ratings for each movie's ``home`` block."""
    if not (block := _read_block(parcels)):
        return
    movies, histories = block
    movie_ids, home_blocks, counts = (
        movies[name].to_numpy() for name in ("movie_id", "home", "uses")
    )
    # A user's ratings for one home block share a vector, so estimate half a vector per rating.
    preagg_idx = np.flatnonzero(counts * solver.rank > 2 * len(solver.pairs))
    preagg_idx = preagg_idx[np.argsort(-counts[preagg_idx], stable=True)[:most_summed]]
    slots = np.full(len(movie_ids), -1)
    slots[preagg_idx] = np.arange(len(preagg_idx))
    acc = _MovieAccumulator(
        solver,
        pa.table({"block": home_blocks[preagg_idx], "movie_id": movie_ids[preagg_idx]}),
    )

    for _, vectors, user_idx, movie_idx, rating in _fit_users(
        solver, movies, histories
    ):
        is_preagg = slots[movie_idx] >= 0
        acc.add(
            slots[movie_idx[is_preagg]], vectors[user_idx[is_preagg]], rating[is_preagg]
        )
        user_idx = user_idx[~is_preagg]
        movie_idx = movie_idx[~is_preagg]
        rating = rating[~is_preagg]
        for home_block, indices in _group_indices_by_block(home_blocks[movie_idx]):
            unique_user_idx, starts = np.unique(user_idx[indices], return_index=True)
            offsets = np.append(starts, len(indices)).astype(np.int32)
            entries = pa.record_batch(
                {"movie_id": movie_ids[movie_idx[indices]], "rating": rating[indices]}
            )
            ratings = pa.ListArray.from_arrays(offsets, entries.to_struct_array())
            features = matrix_to_lists(vectors[unique_user_idx])
            yield _serialize_block(
                home_block, pa.record_batch({"features": features, "ratings": ratings})
            )
    yield from pack_by_block(acc.batches())


def movie_vectors(
    solver: LeastSquaresSolver, parcels: Batches
) -> Iterator[pa.RecordBatch]:
    """Fit a home block's movie vectors from the partial sums and raw ratings of all user blocks."""
    if not (block := _read_block(parcels)):
        return
    movies, contributions = block
    movie_ids = movies["movie_id"].to_numpy()
    acc = _MovieAccumulator(solver, movies)
    for batch in contributions:
        if "products" in batch.schema.names:
            movie_idx = np.searchsorted(movie_ids, batch["movie_id"].to_numpy())
            acc.counts[movie_idx] += batch["rating_count"].to_numpy()
            acc.sums[movie_idx] += lists_to_matrix(batch["products"], len(solver.pairs))
        else:
            user_idx, movie_idx, rating = _ratings_to_coo(batch, movie_ids)
            acc.add(
                movie_idx,
                lists_to_matrix(batch["features"], solver.rank)[user_idx],
                rating,
            )
    yield from solver.solve_batches(acc.batches())
