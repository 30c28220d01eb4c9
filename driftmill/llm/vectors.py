"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
)

from driftmill.operators.lanes import arrow_to_matrix


def is_valid_vector(vector_col: str = "embedding") -> Column:
    """Check that a vector is not null, empty or zero and has no null or non-finite elements."""
    values = col(vector_col).cast("array<double>")
    max_abs = greatest(array_max(values), -array_min(values))
    # array_contains returns null if the value is absent and any element is null.
    is_complete = ~array_contains(values, float("nan"))
    return coalesce(is_complete & (max_abs > 0) & (max_abs < float("inf")), lit(False))


def to_double_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return arrow_to_matrix(vectors).astype(np.float64)


def rescale_vectors(vectors: np.ndarray, axis: int | None = 1) -> np.ndarray:
    """Scale by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=axis, keepdims=True))[1]
    )
