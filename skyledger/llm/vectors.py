"""Helpers for tables of vectors: which rows can be computed with, and exact products of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled(vector: Column, scale: int, offset: int = 0) -> Column:
    """The vector's entries as whole numbers: floor(scale * entry) + offset.

    Null if the vector is null or one of its entries is null, infinite or not a number.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double")) + F.lit(offset)))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    entries = flat.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(flat), len(entries) // max(1, len(flat)))


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b of whole numbers without rounding: in floating point while every sum fits its 53 bits."""
    largest = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b
