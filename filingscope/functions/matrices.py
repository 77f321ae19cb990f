"""Conversion of vector batches between Arrow and NumPy inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def regroup_like(lists: pa.Array, items: pa.Array) -> pa.ListArray:
    """Group the flat ``items`` array into lists with the same lengths as ``lists``."""
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return pa.ListArray.from_arrays(np.r_[0, end_offsets].astype(np.int32), items)


def iter_list_batches(lists: pa.Array, elements_per_batch: int) -> Iterator[pa.Array]:
    """Yield batches of whole lists in order. A batch exceeds ``elements_per_batch`` by at most one list."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    batch_ids = (np.cumsum(lengths) - lengths) // elements_per_batch
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(lists)]
    ):
        yield lists.slice(start, stop - start)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
