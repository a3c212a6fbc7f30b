"""Which vectors an operator can work on, and how it reads and sends them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str = "embedding") -> Column:
    """Whether a vector is there and holds finite numbers only; never null."""
    number = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def usable_vectors(rows: DataFrame, *others: str) -> tuple[DataFrame, int]:
    """Rows with an id and a finite vector of the usual length, as ``vec_id, *others, embedding``; and that length.

    The usual length is that of most vectors, the larger one of two.  Whole numbers stay whole
    numbers, all others become doubles.
    """
    whole = rows.schema["embedding"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    rows = rows.where(F.col("vec_id").isNotNull() & finite() & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint"), *others, F.col("embedding").cast(f"array<{'bigint' if whole else 'double'}>"))
    most = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    return rows.where(F.size("embedding") == size), size


def matrix(batch: pa.RecordBatch, size: int, column: str = "embedding") -> np.ndarray:
    """The vectors of a batch, one a row."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    data = np.ascontiguousarray(rows)
    ends = (np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])


def unpacked(column: pa.Array, kind: str, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), size)
