"""Vectors as packed rows of numbers, which tasks read as NumPy matrices without copying."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: str) -> Column:
    """Whether a vector is there and has neither NULL nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def common_width(vectors: DataFrame, vector: str) -> int:
    """The commonest number of components, the smallest of several; 0 without vectors."""
    found = vectors.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found["n"] if found else 0


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def whole_numbers(x: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """floor(scale * x) in double precision, kept within `limit` on both sides."""
    return np.clip(np.floor(x * scale), -limit, limit)


def packed(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * int(np.prod(rows.shape[1:], dtype=np.int64))
    offsets = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)]).cast(pa.binary())


def unpacked(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """The matrix whose rows `packed` has stored, each of the given shape."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    begin, end = np.frombuffer(offsets, np.int64)[[column.offset, column.offset + len(column)]]
    data = np.frombuffer(data, np.uint8)[begin:end] if data else np.zeros(0, np.uint8)
    return data.view(kind).reshape(len(column), *shape)
