"""Embedding vectors as whole numbers, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components are stored in steps of 1 / SCALE, rounded down.
SCALE = 256


def usable(vector: Column) -> Column:
    """True for vectors that are not null and whose components are all finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & finite


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, x`` of every usable vector; ``x`` holds ``floor(SCALE * component)``."""
    x = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * SCALE).cast("bigint"))
    return vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), x.alias("x"))


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix of ``width`` columns; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out
