"""Embedding columns as arrays of numbers, for code that works on whole batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sound(vector: str) -> Column:
    """Whether an array column is neither null nor holds null or non-finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def longest(rows: DataFrame, vector: str) -> int:
    """Number of components of the longest vector; 0 without rows."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def padded(vector: str, width: int) -> Column:
    """The vector with zeros at its end, so that all have ``width`` components."""
    zero = F.lit(0.0).cast("float")
    return F.concat(vector, F.array_repeat(zero, F.lit(width) - F.size(vector)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row for each vector of a column of vectors of ``width`` components, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
