"""Helpers for embedding vectors, as Spark array columns and as NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite. Spark orders NaN above infinity."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def to_fixed_point(vector: Column, scale: float, offset: int = 0) -> Column:
    """Quantize each element ``x`` to ``floor(scale * x) + offset``. Null or non-finite vectors become null."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale) + offset),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding those shorter than ``dim``."""
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(vectors) * dim:
        return values.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
