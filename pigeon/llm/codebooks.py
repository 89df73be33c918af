"""Vector codes: every part of a vector becomes the index of its nearest codebook entry.

Vectors are turned into integers and cut into parts; each part position has a
codebook, refined in rounds of assigning parts and averaging them.  The search for
the nearest entry measures few distances.  Each part's distances to a few fixed
pivots are computed once and stored beside it.  In every round, the difference
between a part's and an entry's distance to a pivot bounds their own distance
from below.  Entries are tried in the order of these bounds until the next bound
exceeds the best distance found.  All distances that decide are exact integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize
from pigeon.llm.vectors import blocks, dimensions, finite, in_parts, matrix, summed
from pigeon.operators.lookups import small_side

SCALE = 256
# Larger components would overflow the exact sums of squares.
LARGEST = 1 << 20
# Relative and absolute rounding error granted to a lower bound.
ROUNDING = 1e-12, 1e-6


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row to every point."""
    return np.sqrt(((rows[:, None, :] - points[None, :, :]) ** 2).sum(axis=2).astype(np.float64))


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: each next one has the largest summed distance to those before."""
    chosen, total = [0], np.zeros(len(entries))
    while len(chosen) < min(count, len(entries)):
        total += _distances(entries, entries[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return entries[chosen]


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of every part, ties to the lower index, and its squared distance.

    Also returns how many distances were computed.
    """
    between = _distances(entries, pivots)
    bounds = np.abs(to_pivots[:, None, 0] - between[None, :, 0])
    for p in range(1, len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, None, p] - between[None, :, p]), out=bounds)
    code, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    live, tried = np.arange(len(parts)), 0
    while len(live):
        at = bounds.argmin(axis=1)
        row = np.arange(len(live))
        low = bounds[row, at]
        bounds[row, at] = np.inf
        near = low * (1 - ROUNDING[0]) - ROUNDING[1] <= np.sqrt(best[live])
        live, at, bounds = live[near], at[near], bounds[near]
        found = ((parts[live] - entries[at]) ** 2).sum(axis=1)
        tried += len(live)
        better = (found < best[live]) | ((found == best[live]) & (at < code[live]))
        code[live[better]], best[live[better]] = at[better], found[better]
    return code, best, tried


class Codebooks:
    """Entries and fixed pivots of every part position, as exact integers."""

    def __init__(self, first: np.ndarray, parts: int, pivots: int = 4):
        self.entries = [np.ascontiguousarray(x) for x in np.split(first, parts, axis=1)]
        self.pivots = [choose_pivots(x, pivots) for x in self.entries]

    def pivot_distances(self, rows: np.ndarray) -> np.ndarray:
        """Distances of each row's parts to the pivots of their positions, side by side."""
        cut = np.split(rows, len(self.entries), axis=1)
        return np.concatenate([_distances(part, pivots) for part, pivots in zip(cut, self.pivots)], axis=1)

    def assign(self, rows: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes per row and part position, and each row's summed squared distances."""
        cut = np.split(rows, len(self.entries), axis=1)
        measured = np.split(to_pivots, len(self.entries), axis=1)
        found = [nearest_entries(*x)[:2] for x in zip(cut, measured, self.entries, self.pivots)]
        return np.stack([code for code, _ in found], axis=1), sum(error for _, error in found)

    def sums(self, rows: np.ndarray, to_pivots: np.ndarray) -> np.ndarray:
        """Per part position and entry: the sum of its parts and, last, their number."""
        codes, _ = self.assign(rows, to_pivots)
        out = []
        for part, code, entries in zip(np.split(rows, len(self.entries), axis=1), codes.T, self.entries):
            # Exact: a block's sums stay far below 2**53.
            columns = [np.bincount(code, column, len(entries)) for column in part.T]
            out.append(np.stack([*columns, np.bincount(code, minlength=len(entries))], axis=1))
        return np.array(out).astype(np.int64)

    def replace(self, sums: np.ndarray) -> None:
        """Move each used entry to the rounded-down mean of its parts."""
        for entries, total in zip(self.entries, sums):
            used = total[:, -1] > 0
            entries[used] = total[used, :-1] // total[used, -1:]

    def digest(self) -> str:
        """Checksum of all entries' components, in decimal, separated by commas."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled by 256 and rounded down."""
    values = matrix(column, width)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST}; scale the vectors down")
    return np.floor(values * SCALE).astype(np.int64)


def compress(
    spark: SparkSession,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, Codebooks | None]:
    """Return (id, label, code, error) per usable vector, and the codebooks.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as ending in zeros, up to the next multiple of
    ``parts`` of the longest one.  The codebooks start as the vectors with the
    smallest ids (equal ids by their vectors, null ids last); with fewer vectors
    than ``entries`` they are smaller.  Repeated rows count and come back as often
    as they occur.  Without vectors the table is empty and there are no codebooks.
    Components beyond 2**20 raise an error.
    """
    label_type = vectors.schema[label_col].dataType.simpleString()
    usable = vectors.where(finite(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    width = -(-dimensions(usable, "vector") // parts) * parts
    first = usable.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first) or not width:
        return spark.createDataFrame([], f"id long, label {label_type}, code string, error long"), None
    books = Codebooks(whole_numbers(first, width), parts)

    def measured(batches):
        for block in blocks(batches, width):
            rows = whole_numbers(block.column(2), width)
            yield pa.record_batch(
                {
                    "id": block.column(0),
                    "label": block.column(1),
                    "x": pa.array(list(rows), pa.list_(pa.int64())),
                    "pivots": pa.array(list(books.pivot_distances(rows)), pa.list_(pa.float64())),
                }
            )

    table, _ = materialize(
        spark, usable.mapInArrow(measured, f"id long, label {label_type}, x array<long>, pivots array<double>"), "vector-parts"
    )
    to_pivots = parts * len(books.pivots[0])
    sized = in_parts(table.select("x", "pivots"), table.count())

    def rows_of(block, at):
        return matrix(block.column(at), width).astype(np.int64), matrix(block.column(at + 1), to_pivots)

    for _ in range(rounds):
        like = np.zeros((parts, len(books.entries[0]), width // parts + 1), np.int64)
        books.replace(summed(sized, lambda block: books.sums(*rows_of(block, 0)), width, like))

    def coded(batches):
        for block in blocks(batches, width):
            codes, errors = books.assign(*rows_of(block, 2))
            text = ["".join(f"{c:02x}" for c in row) for row in codes.tolist()]
            yield pa.record_batch({"id": block.column(0), "label": block.column(1), "code": text, "error": errors})

    return table.mapInArrow(coded, f"id long, label {label_type}, code string, error long"), books


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of the stored embeddings, with each label's total error."""
    codes, books = compress(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    codes, _ = materialize(spark, codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(small_side(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        "code",
        "error",
        "label_error",
        F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"),
    )
