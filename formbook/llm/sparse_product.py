"""Compute one tile of the product of a sparse binary matrix and its transpose."""

import numpy as np

from formbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    iter_row_slices,
)

# Dense multiplication is cheaper for columns that contribute to more than this fraction of the tile's cells.
DENSITY_THRESHOLD = 1 / 256
_MIN_DENSE_PAIRS = 64
_DENSE_COLUMNS_PER_BATCH = 1024
_PAIRS_PER_BATCH = 2**21

Matrix = tuple[np.ndarray, np.ndarray]


def count_overlaps(left: Matrix, right: Matrix) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows. Inputs are CSR (row offsets, column indices)."""
    left_columns, left_offsets, left_rows = _transpose(*left)
    right_columns, right_offsets, right_rows = _transpose(*right)
    _, left_idx, right_idx = np.intersect1d(
        left_columns, right_columns, assume_unique=True, return_indices=True
    )
    left_start = left_offsets[left_idx]
    left_count = np.diff(left_offsets)[left_idx]
    right_start = right_offsets[right_idx]
    right_count = np.diff(right_offsets)[right_idx]
    height = len(left[0]) - 1
    width = len(right[0]) - 1
    counts = np.zeros((height, width), np.int64)
    pair_counts = left_count * right_count
    is_dense = pair_counts > max(DENSITY_THRESHOLD * counts.size, _MIN_DENSE_PAIRS)

    dense_columns = np.flatnonzero(is_dense)
    for batch_start in range(0, len(dense_columns), _DENSE_COLUMNS_PER_BATCH):
        batch = dense_columns[batch_start : batch_start + _DENSE_COLUMNS_PER_BATCH]
        product = _to_dense(
            height, left_rows, left_start[batch], left_count[batch]
        ).T @ _to_dense(width, right_rows, right_start[batch], right_count[batch])
        counts += product.astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense)
    for batch_slice in iter_row_slices(
        lengths_to_offsets(pair_counts[sparse_columns]), _PAIRS_PER_BATCH
    ):
        batch = sparse_columns[batch_slice]
        columns = np.repeat(batch, left_count[batch])
        cells = np.repeat(
            left_rows[concat_ranges(left_start[batch], left_count[batch])] * width,
            right_count[columns],
        )
        cells += right_rows[concat_ranges(right_start[columns], right_count[columns])]
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def _transpose(
    offsets: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transpose a CSR matrix, returning its distinct columns, their offsets and their row indices."""
    order = np.argsort(columns)
    column_offsets = run_offsets(columns[order])
    return (
        columns[order[column_offsets[:-1]]],
        column_offsets,
        offsets_to_row_indices(offsets)[order],
    )


def _to_dense(
    size: int, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(starts), size), np.float32)
    matrix[
        offsets_to_row_indices(lengths_to_offsets(counts)),
        rows[concat_ranges(starts, counts)],
    ] = 1
    return matrix
