"""Embedding columns: which vectors take part, and their numpy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str = "embedding") -> Column:
    """False for vectors that are null, zero, or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def lengths(vectors: DataFrame) -> list[int]:
    """The lengths that two or more usable vectors have. Only vectors of equal length can be compared."""
    sizes = vectors.where(usable()).groupBy(F.size("embedding").alias("size")).count()
    return sorted(row["size"] for row in sizes.where("count > 1").collect())


def matrix(column: pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
