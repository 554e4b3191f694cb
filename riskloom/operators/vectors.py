"""Passing ``array<double>`` columns between Arrow batches and NumPy inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One matrix row per non-null vector; null elements become NaN."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """One vector per matrix row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
