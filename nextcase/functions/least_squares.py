"""Weighted least-squares step of implicit-feedback matrix factorization for one tile of ratings.

With the opposite side's factors ``y`` held fixed, a row's factor vector ``x`` solves

    (sum_all y y^T + sum_rated (w - 1) y y^T + regularization * I) x = sum_rated w y,    w = alpha * rating

(Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", 2008). Every
term is a sum over ``y``, so the normal equations of a row can be summed across tiles.
"""

from collections.abc import Iterator

import numpy as np
from pandas.util import hash_array

# Rows whose lengths differ by less than this ratio are padded to the same length and batched together.
_LENGTH_RATIO = 1.15

# Vector elements per batched matrix multiplication, sized to keep the gathered vectors in the CPU cache.
_BATCH_ELEMENTS = 49_152

# Minimum factor count at which a symmetric product (A^T A) is faster, since BLAS computes only one triangle.
_SYMMETRIC_WIDTH = 32

# Number of store-product pairs gathered and scored per batch.
_BATCH_RATINGS = 1024

# Width of the zero-centered range used to initialize factors.
_INIT_RANGE = 0.35


class SparseRows:
    """A tile's positive ratings, grouped by store or by product and padded for batched matrix multiplication."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, ratings: np.ndarray, num_rows: int
    ):
        order = np.argsort(rows.astype(np.min_scalar_type(num_rows)), kind="stable")
        lengths = np.bincount(rows, minlength=num_rows)
        starts = np.cumsum(lengths) - lengths
        # Append a padding entry with rating 0 and column -1, which points to the zero vector.
        columns = np.append(columns[order], -1)
        ratings = np.append(ratings[order], 0.0)
        columns = columns.astype(np.min_scalar_type(-2 - columns.max()))
        self._height = num_rows
        self._classes = []
        for row_ids in _bucket_by_length(lengths):
            offsets = np.arange(lengths[row_ids].max())
            indices = np.where(
                offsets < lengths[row_ids, None], starts[row_ids, None] + offsets, -1
            )
            self._classes.append((row_ids, columns[indices], ratings[indices]))

    def solve(
        self, fixed_factors: np.ndarray, alpha: float, regularization: float
    ) -> np.ndarray:
        """Solve for each row's factors. ``fixed_factors`` must contain all vectors of the opposite side."""
        num_factors = fixed_factors.shape[1]
        # In this basis the regularized Gram matrix shared by all rows is the identity, so a row with
        # fewer ratings than factors only needs a system with one equation per rating.
        basis = np.linalg.inv(
            np.linalg.cholesky(
                fixed_factors.T @ fixed_factors + regularization * np.eye(num_factors)
            )
        )
        vectors = np.zeros((self._height, num_factors, 1))
        for row_ids, rated_factors, weights in self._gather(
            fixed_factors @ basis.T, alpha
        ):
            if rated_factors.shape[1] < num_factors:
                system = rated_factors @ rated_factors.mT
                system *= weights - 1
                vectors[row_ids] = rated_factors.mT @ np.linalg.solve(
                    _add_to_diagonal(system, 1.0), weights
                )
            else:
                lhs, rhs = _weighted_sums(rated_factors, weights)
                vectors[row_ids] = np.linalg.solve(_add_to_diagonal(lhs, 1.0), rhs)
        return vectors[:, :, 0] @ basis

    def add_equations(
        self, terms: np.ndarray, fixed_factors: np.ndarray, alpha: float
    ) -> None:
        """Add each row's rating contributions to ``terms`` in place. See `compute_shared_terms` for the layout."""
        num_factors = fixed_factors.shape[1]
        upper_indices = np.ravel_multi_index(
            np.triu_indices(num_factors), (num_factors, num_factors)
        )
        for row_ids, rated_factors, weights in self._gather(
            fixed_factors, alpha, least_length=num_factors
        ):
            lhs, rhs = _weighted_sums(rated_factors, weights)
            lhs = lhs.reshape(len(row_ids), -1).take(upper_indices, axis=1)
            terms[row_ids] += np.concatenate(
                [lhs, rhs[:, :, 0], weights.sum(axis=1)], axis=1
            )

    def _gather(
        self, fixed_factors: np.ndarray, alpha: float, least_length: int = 1
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of row indices, rated factors and weights, budgeting at least ``least_length`` ratings per row."""
        padded = np.vstack([fixed_factors, np.zeros(fixed_factors.shape[1])])
        for row_ids, columns, ratings in self._classes:
            batch_size = max(
                1,
                _BATCH_ELEMENTS
                // (max(columns.shape[1], least_length) * fixed_factors.shape[1]),
            )
            for start in range(0, len(row_ids), batch_size):
                batch = slice(start, start + batch_size)
                yield row_ids[batch], padded.take(
                    columns[batch], axis=0
                ), alpha * ratings[batch, :, None]


def init_factors(
    ids: np.ndarray, num_factors: int, seed: int, repeat_no: int
) -> np.ndarray:
    """Generate a random factor vector for each ID, independent of the other IDs and of partitioning."""
    salts = np.random.default_rng([seed % 2**64, repeat_no]).integers(
        2**64, size=num_factors, dtype=np.uint64
    )
    samples = hash_array((hash_array(ids)[:, None] ^ salts).ravel()) / 2.0**64
    return (samples.reshape(-1, num_factors) - 0.5) * _INIT_RANGE


def compute_shared_terms(fixed_factors: np.ndarray) -> np.ndarray:
    """Compute the normal-equation terms that ``fixed_factors`` contributes to every row, regardless of ratings.

    The layout is the upper triangle of the left-hand side, the right-hand side, then the loss of a zero vector.
    """
    num_factors = fixed_factors.shape[1]
    return np.concatenate(
        [
            (fixed_factors.T @ fixed_factors)[np.triu_indices(num_factors)],
            np.zeros(num_factors + 1),
        ]
    )


def solve_normal_equations(
    terms: np.ndarray, regularization: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each row's accumulated normal equations, returning the factor vectors and their losses."""
    num_factors = round((np.sqrt(8 * terms.shape[1] + 1) - 3) / 2)
    upper_indices = np.triu_indices(num_factors)
    layout = np.zeros((num_factors, num_factors), dtype=np.intp)
    layout[upper_indices] = layout.T[upper_indices] = np.arange(len(upper_indices[0]))
    rhs = terms[:, -num_factors - 1 : -1]
    vectors = np.empty_like(rhs)
    batch_size = max(1, _BATCH_ELEMENTS // num_factors**2)
    for start in range(0, len(terms), batch_size):
        batch = slice(start, start + batch_size)
        system = _add_to_diagonal(terms[batch].take(layout, axis=1), regularization)
        vectors[batch] = np.linalg.solve(system, rhs[batch, :, None])[:, :, 0]
    return vectors, terms[:, -1] - np.vecdot(rhs, vectors)


def score_pairs(
    stores: np.ndarray, products: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot product of the store and product factors for each (row, column) pair."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _BATCH_RATINGS):
        batch = slice(start, start + _BATCH_RATINGS)
        scores[batch] = np.einsum(
            "ij,ij->i",
            stores.take(rows[batch], axis=0),
            products.take(columns[batch], axis=0),
        )
    return scores


def excess_squared_error(
    stores: np.ndarray,
    products: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    ratings: np.ndarray,
) -> float:
    """Compute a tile's squared error over all pairs, minus that of an all-zero baseline.

    The squared scores of all pairs sum to the inner product of the store and product Gram matrices,
    so only the rated pairs need to be scored.
    """
    squared_scores = np.vdot(stores.T @ stores, products.T @ products)
    return squared_scores - 2 * ratings @ score_pairs(stores, products, rows, columns)


def _weighted_sums(
    rated_factors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``sum((w - 1) y y^T)`` and ``sum(w y)`` for each row. May overwrite ``rated_factors``."""
    rhs = rated_factors.mT @ weights
    excess_weights = weights - (weights > 0)
    if rated_factors.shape[2] < _SYMMETRIC_WIDTH or excess_weights.min() < 0:
        return rated_factors.mT @ (excess_weights * rated_factors), rhs
    rated_factors *= np.sqrt(excess_weights)
    return rated_factors.mT @ rated_factors, rhs


def _add_to_diagonal(matrices: np.ndarray, value: float) -> np.ndarray:
    np.einsum("nii->ni", matrices)[...] += value
    return matrices


def _bucket_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    nonempty_rows = np.flatnonzero(lengths)
    buckets = np.ceil(np.log(lengths[nonempty_rows]) / np.log(_LENGTH_RATIO))
    for bucket in np.unique(buckets):
        yield nonempty_rows[buckets == bucket]
