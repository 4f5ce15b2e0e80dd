"""Shared helpers for embedding operators: vector validation and exact cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, mode, size, when

from shopmart.llm.arrays import to_numpy

# Row indices into a left and a right matrix.
Pairs = tuple[np.ndarray, np.ndarray]


def validate_vectors(df: DataFrame, dim: int | None = None) -> tuple[DataFrame, int]:
    """Return a DataFrame of `vec_id` and `vector`, and the dimension (by default the most common).

    Vectors that are all zero, have the wrong dimension, or contain a null or non-finite value are
    set to null.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    if dim is None:
        dim = df.filter(is_valid).agg(mode(size(vector), True)).first()[0] or 1
    validated_vector = when(is_valid & (size(vector) == dim), vector)
    return df.select(col("vec_id").cast("long"), validated_vector.alias("vector")), dim


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return to_numpy(array.flatten()).reshape(-1, width)


def to_scaled_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two to avoid overflow when squared."""
    vectors = to_matrix(column, dim).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def paired_cosines(left: np.ndarray, right: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Return each row pair's cosine similarity. Unlike matmul, equal pairs round identically."""
    norms = (
        np.linalg.norm(left, axis=1)[pairs[0]] * np.linalg.norm(right, axis=1)[pairs[1]]
    )
    return paired_dot_products(left, right, pairs) / norms


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, pairs: Pairs
) -> np.ndarray:
    products = np.empty(len(pairs[0]), left.dtype)
    for chunk in chunks(len(products), 2048):
        products[chunk] = (left[pairs[0][chunk]] * right[pairs[1][chunk]]).sum(axis=1)
    return products


def chunks(count: int, chunk_size: int) -> list[slice]:
    return [
        slice(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    ]
