"""Conversions between Arrow and NumPy, and row-wise top-k selection on score matrices."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

Columns = Mapping[str, pa.Array | np.ndarray]

# For k up to this threshold, repeated argmax passes are cheaper than sorting each row.
_SMALL_K_THRESHOLD = 48


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    elements = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return elements.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_blob(matrix: np.ndarray) -> pa.Array:
    """Wrap a matrix as a single Arrow binary value without copying."""
    offsets = np.array([0, matrix.nbytes], dtype=np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    )


def from_blob(blobs: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Return the first binary value as a flat array, avoiding the copy made by scalar access."""
    _, offsets, data = blobs.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(blobs.type) else np.int32
    start, end = np.frombuffer(offsets, offset_type, count=blobs.offset + 2)[
        -2:
    ].tolist()
    return np.frombuffer(data[start:end] if start < end else b"", dtype)


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row as a zero-copy, single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def build_keyed_batch(key: Mapping[str, pa.Scalar], columns: Columns) -> pa.RecordBatch:
    """Build a batch from ``columns``, with the values of ``key`` repeated on every row."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {**{name: pa.repeat(value, num_rows) for name, value in key.items()}, **columns}
    )


def find_indices(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy(zero_copy_only=False)
    )


def top_k_per_row(
    scores: np.ndarray, k: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and 1-based ranks of each row's top ``k`` scores.

    Ties are broken by the lowest column index. Scores of negative infinity are never selected.
    """
    k = np.minimum(k, np.count_nonzero(scores > -np.inf, axis=1))
    top_columns = np.zeros((len(scores), max(k.max(initial=0), 0)), dtype=np.intp)
    use_sort = k > _SMALL_K_THRESHOLD
    top_columns[use_sort] = np.argsort(-scores[use_sort], axis=1, kind="stable")[
        :, : top_columns.shape[1]
    ]
    remaining = scores[~use_sort]
    for rank in range(k[~use_sort].max(initial=0)):
        top_columns[~use_sort, rank] = best_columns = remaining.argmax(axis=1)
        remaining[np.arange(len(remaining)), best_columns] = -np.inf
    rows, ranks = np.nonzero(np.arange(top_columns.shape[1]) < k[:, None])
    return rows, top_columns[rows, ranks], (ranks + 1).astype(np.int32)


def top_k_with_min_score(
    scores: np.ndarray, k: int, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `top_k_per_row`, but only for scores at or above a finite per-row minimum. Faster when fewer qualify."""
    eligible = scores >= min_scores[:, None]
    overflow_rows = np.flatnonzero(
        np.bitwise_count(np.packbits(eligible, axis=1)).sum(axis=1) > k
    )
    rows, columns, _ = top_k_per_row(
        np.where(eligible[overflow_rows], scores[overflow_rows], -np.inf), k
    )
    eligible[overflow_rows] = False
    eligible[overflow_rows[rows], columns] = True
    rows, columns = np.divmod(np.flatnonzero(eligible), scores.shape[1])
    order = np.lexsort((-scores[rows, columns], rows))
    return (
        rows,
        columns[order],
        (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32),
    )


def count_below(
    sorted_matrix: np.ndarray, rows: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Count the entries below the corresponding threshold in each of ``rows``. Rows must be sorted ascending."""
    num_cols = sorted_matrix.shape[1]
    count = np.zeros(len(rows), dtype=np.int64)
    for power in reversed(range(num_cols.bit_length())):
        probe = np.minimum(count + (1 << power), num_cols)
        count = np.where(sorted_matrix[rows, probe - 1] < thresholds, probe, count)
    return count
