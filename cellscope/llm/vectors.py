"""Vectors of whole numbers as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def dense(lists: pa.ListArray) -> np.ndarray:
    """One row for each vector, shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(sizes, default=0)), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(lists)), sizes), place] = values
    return out


def widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
