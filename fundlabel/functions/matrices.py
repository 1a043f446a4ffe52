"""Columns of equally long arrays as NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per array."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def padded_positions(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per list of positions, filled up with -1."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=0)), -1, np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def count_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For padded positions along the last axis, how many are on one side only. The other axes broadcast."""
    counts = (left >= 0).sum(axis=-1, dtype=np.int16) + (right >= 0).sum(
        axis=-1, dtype=np.int16
    )
    for own in np.moveaxis(left, -1, 0):
        for other in np.moveaxis(right, -1, 0):
            counts -= np.int16(2) * ((own == other) & (own >= 0))
    return counts


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices, by one matrix product."""
    distances = (-2 * left) @ right.T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; a row of zeros stays as it is."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def sum_runs(
    matrix: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sums over consecutive runs of rows. Adding runs of one length together is far faster than ``reduceat``."""
    starts = lengths.cumsum() - lengths
    sums = np.empty((len(lengths), matrix.shape[1]), dtype or matrix.dtype)
    for length in np.unique(lengths):
        runs = np.flatnonzero(lengths == length)
        sums[runs] = matrix[np.arange(length)[:, None] + starts[runs]].sum(
            axis=0, dtype=dtype
        )
    return sums


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """For each element of the flattened lists, the position of the list that it came from."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
