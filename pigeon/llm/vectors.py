"""Vector columns as numpy matrices, and sums over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values of a matrix that a task holds at a time.
VALUES_PER_BLOCK = 1 << 18
# Partial sums that may reach the driver, and rows that deserve a task of their own.
MOST_PARTS, ROWS_PER_PART = 4096, 10_000


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(known, F.lit(False))


def dimensions(df: DataFrame, vector: str) -> int:
    """Length of the longest vector; shorter ones count as ending in zeros."""
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows, in double precision, zeros after short ones."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == width).all():
        return values.reshape(-1, width).astype(np.float64)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a matrix of their vectors stays small."""
    step = max(1, VALUES_PER_BLOCK // max(1, width))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def in_parts(df: DataFrame, rows: int) -> DataFrame:
    """Join small partitions, so that a table read many times costs few tasks."""
    return df.coalesce(min(MOST_PARTS, max(1, -(-rows // ROWS_PER_PART))))


def summed(df: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray], width: int, like: np.ndarray) -> np.ndarray:
    """Sum ``add(block)`` over all rows of ``df``; the sums have the shape and type of ``like``.

    Every task sends one partial sum, so pass a table made by ``in_parts``.
    """
    shape, kind = like.shape, like.dtype

    def run(batches):
        total = np.zeros(shape, kind)
        for block in blocks(batches, width):
            total += add(block)
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    parts = df.mapInArrow(run, "total binary").toArrow()["total"]
    return sum((np.frombuffer(p.as_buffer(), kind).reshape(shape) for p in parts), np.zeros(shape, kind))
