"""Vectors as numpy matrices, with the rule for vectors that take part in a search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column, length: int) -> Column:
    """True for a vector of `length` finite components, not all zero."""
    return ((F.size(vector) == length)
            & F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
            & F.exists(vector, lambda x: x != 0))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most common vector length (the larger of two equally common ones); 0 for an empty table."""
    row = (vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).count()
           .orderBy(F.desc("count"), F.desc("length")).first())
    return 0 if row is None else row["length"]


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """A column of vectors of one length as a (rows, length) matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
