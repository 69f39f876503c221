"""Vector columns as matrices: which rows count, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def finite(vector: Column) -> Column:
    """True for vectors with entries that are all numbers; NaN sorts above infinity."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))), F.lit(False))


def even_vectors(rows: DataFrame, column: str, key: str) -> tuple[DataFrame, int]:
    """The rows whose vector is finite and as long as that of the smallest key, and that length (0: no rows)."""
    rows = rows.where(finite(F.col(column)))
    first = rows.orderBy(key, column).select(F.size(column).alias("width")).first()
    return rows.where(F.size(column) == (first.width if first else 0)), first.width if first else 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` entries each as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
