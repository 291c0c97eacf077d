"""Build and solve least-squares normal equations on Arrow batches.

Each rating is appended to the fixed factor vector it is fitted against. The pairwise products of
this augmented vector's components, summed over an id's ratings, are sufficient statistics for
fitting that id's factors. They form the upper triangle of the augmented Gram matrix, and partial
sums can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def product_pairs(rank: int) -> list[tuple[int, int]]:
    """Return the upper-triangle index pairs of the augmented Gram matrix."""
    return [(i, j) for i in range(rank + 1) for j in range(i, rank + 1)]


def lists_to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix of doubles with one row per list."""
    return pc.list_flatten(list_array).to_numpy().astype(float).reshape(-1, width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class LeastSquaresSolver:
    """Fits factor vectors for a given rank and regularisation parameter."""

    def __init__(self, rank: int, reg_param: float):
        self.rank = rank
        self.reg_param = reg_param
        self.pairs = product_pairs(rank)

    def solve_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each row's ``products`` with the fitted ``features`` and ``squared_error``."""
        for batch in batches:
            sums = lists_to_matrix(batch["products"], len(self.pairs))
            factors, squared_errors = self.solve(sums, batch["rating_count"].to_numpy())
            yield (
                batch.drop_columns("products")
                .append_column("features", matrix_to_lists(factors))
                .append_column("squared_error", pa.array(squared_errors))
            )

    def user_vectors(
        self, user_batches: Iterable[pa.RecordBatch], movies: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Fit each user's factors to their ``ratings``. ``movies`` must be sorted by id."""
        for batch, user_factors, *_ in self._fit_users(user_batches, movies):
            yield pa.record_batch(
                {"user_id": batch["user_id"], "features": matrix_to_lists(user_factors)}
            )

    def movie_products(
        self, user_batches: Iterable[pa.RecordBatch], movies: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Fit user factors, then yield partial rating counts and ``products`` for each movie."""
        counts = np.zeros(len(movies), np.int64)
        sums = np.zeros((len(movies), len(self.pairs)))
        for _, user_factors, user_idx, movie_idx, ratings in self._fit_users(
            user_batches, movies
        ):
            counts += np.bincount(movie_idx, minlength=len(movies))
            sums += self._products(
                movie_idx,
                len(movies),
                [*user_factors.T.take(user_idx, axis=1), ratings],
            )
        rated_idx = np.flatnonzero(counts)
        movie_ids = movies["movie_id"].to_numpy()[rated_idx]
        yield pa.record_batch(
            {
                "movie_id": movie_ids,
                "rating_count": counts[rated_idx],
                "products": matrix_to_lists(sums[rated_idx]),
            }
        )

    def _fit_users(
        self, user_batches: Iterable[pa.RecordBatch], movies: pa.Table
    ) -> Iterator[tuple]:
        """Yield each batch, its user factors, and each rating's user index, movie index and value."""
        movie_ids = movies["movie_id"].to_numpy()
        movie_factors = lists_to_matrix(movies["features"], self.rank)
        for batch in user_batches:
            counts = batch["ratings"].value_lengths().to_numpy()
            entries = batch["ratings"].flatten()
            user_idx = np.arange(len(batch)).repeat(counts)
            movie_idx = np.searchsorted(movie_ids, entries.field("movie_id").to_numpy())
            ratings = entries.field("rating").to_numpy()
            sums = self._products(
                user_idx,
                len(batch),
                [*movie_factors.T.take(movie_idx, axis=1), ratings],
            )
            yield batch, self.solve(sums, counts)[0], user_idx, movie_idx, ratings

    def _products(
        self, group_idx: np.ndarray, num_groups: int, components: list[np.ndarray]
    ) -> np.ndarray:
        """Sum the pairwise products of ``components`` (the factors, then the rating) by group."""
        sums = [
            np.bincount(group_idx, components[i] * components[j], num_groups)
            for i, j in self.pairs
        ]
        return np.column_stack(sums)

    def solve(
        self, sums: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fitted factors and squared error for each row of summed products."""
        matrix = np.empty((len(sums), self.rank + 1, self.rank + 1))
        rows, columns = np.transpose(self.pairs)
        matrix[:, rows, columns] = matrix[:, columns, rows] = sums
        gram = matrix[:, :-1, :-1]
        rhs = matrix[:, :-1, -1]
        sum_squares = matrix[:, -1, -1]
        penalty = self.reg_param * counts[:, None]
        lhs = gram + penalty[..., None] * np.eye(self.rank)
        factors = np.linalg.solve(lhs, rhs[..., None])[..., 0]
        explained = (factors * (rhs + penalty * factors)).sum(axis=1)
        return factors, np.maximum(sum_squares - explained, 0.0)
