"""Shared helpers for embedding operators: vector validation and conversion between Arrow and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite components. Never returns null."""
    # array_contains returns null when there is no match and the array contains a null.
    is_finite = (
        ~F.array_contains(vector, math.nan)
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )
    return F.coalesce(is_finite, F.lit(False))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a 2D NumPy array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
