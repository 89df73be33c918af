"""Approximate nearest neighbours with randomly rotated one-bit codes.

Every vector is rotated by a fixed random rotation and reduced to the signs of its
coordinates, packed into 64-bit words, plus two scalars: its length and how well
the signs point along it.  From the packed bits and the scalars the inner product
with a query is estimated, with a bound on the error.  Only vectors whose upper
bound reaches the k-th best lower bound are compared exactly.

Queries and vectors meet in tiles of bounded size, each query in every tile of
rows, so no task holds more than one block of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VECTORS_PER_TILE = 8192
QUERIES_PER_TILE = 4096
QUERY_BITS = 6
# Widths of the error bound, in standard deviations of the estimate.
BOUND = 4.0
# Queries that a tile compares together, and the relative error that their products may have.
QUERIES_AT_ONCE = 16
ROUNDING = 1e-11


def rotation(dimensions: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Packed signs and correction scalars of rotated vectors (rows of ``vectors``)."""

    def __init__(self, vectors: np.ndarray):
        n, d = vectors.shape
        self.dimensions = d
        turned = vectors @ rotation_of(d)
        self.lengths = np.linalg.norm(vectors, axis=1)
        # Inner product of the unit vector with its unit sign vector.
        self.along = np.abs(turned).sum(axis=1) / (np.sqrt(d) * self.lengths)
        self.spread = np.sqrt(np.maximum(0, 1 - self.along**2)) / self.along / np.sqrt(max(1, d - 1))
        self.codes = self.pack(turned > 0)
        self.balance = 2 * np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64) - d

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits, axis=1)
        return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with each query, and the half-widths of their bounds.

        Both have a row for each query.  The rotated queries are rounded to a few bits
        per coordinate, so their products with the signs are weighted sums of bit counts.
        """
        turned = queries @ rotation_of(self.dimensions)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum(np.ptp(turned, axis=1, keepdims=True) / (2**QUERY_BITS - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        ones = np.zeros((len(queries), len(self.codes)), np.int64)
        for bit in reversed(range(QUERY_BITS)):
            ones *= 2
            planes = self.pack((levels >> bit & 1).astype(bool))
            for word, plane in zip(self.codes.T, planes.T):
                ones += np.bitwise_count(word & plane[:, None])
        signed = step * (2 * ones - levels.sum(axis=1, keepdims=True)) + low * self.balance
        estimate = signed * (self.lengths / (np.sqrt(self.dimensions) * self.along))
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        rounding = step / 2 * np.sqrt(self.dimensions)
        return estimate, lengths * (BOUND * self.lengths * self.spread) + rounding * (self.lengths / self.along)


_rotations: dict[int, np.ndarray] = {}


def rotation_of(dimensions: int) -> np.ndarray:
    if dimensions not in _rotations:
        _rotations[dimensions] = rotation(dimensions)
    return _rotations[dimensions]


def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of every row, minus infinity if it has fewer."""
    at = values.shape[1] - k
    return np.partition(values, at, axis=1)[:, at, None] if at >= 0 else np.full((len(values), 1), -np.inf)


def nearest(codes: OneBitCodes, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> pd.DataFrame:
    """Ids and exact inner products of each query's k best vectors other than its own."""
    estimate, width = codes.estimate(queries)
    others = ids != query_ids[:, None]
    near = estimate + width >= kth_largest(np.where(others, estimate - width, -np.inf), k)
    near = others & (near | (others.sum(axis=1, keepdims=True) <= k))
    # One product compares all vectors that are near any of the queries.
    rows = np.flatnonzero(near.any(axis=0))
    near = near[:, rows]
    products = np.where(near, queries @ vectors[rows].T, -np.inf)
    # Its last digits depend on the place of a row, so close calls are decided by sums taken alike.
    slack = ROUNDING * np.linalg.norm(queries, axis=1, keepdims=True) * codes.lengths.max()
    near &= ~(products < kth_largest(products, k) - slack)
    found = []
    for query_id, query, close in zip(query_ids, queries, near):
        at = rows[close]
        scores = np.einsum("ij,j->i", vectors[at], query)
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[at][best], scores[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _tile(k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            # Vectors of different dimensions never meet.
            sizes = vectors["vector"].map(len)
            for size, asked in queries.groupby(queries["vector"].map(len)):
                rows = vectors[sizes == size]
                if not len(rows):
                    continue
                matrix, ids = np.stack(rows["vector"].to_numpy()), rows["id"].to_numpy()
                codes = OneBitCodes(matrix)
                for at in range(0, len(asked), QUERIES_AT_ONCE):
                    some = asked.iloc[at : at + QUERIES_AT_ONCE]
                    out.append(nearest(codes, matrix, ids, np.stack(some["vector"].to_numpy()), some["id"].to_numpy(), k))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return the ``k`` vectors with the largest inner product for every query.

    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller
    id.  A query never finds rows with its own id.  Vectors that are null, empty,
    zero or hold a null or non-finite component, and rows without an id, take no
    part.  Repeated rows count once.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.where(F.col(id_col).isNotNull() & finite & F.exists(v, lambda x: x != 0))
        return rows.select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector")).dropDuplicates(["id", "vector"])

    vectors, queries = usable(vectors), usable(queries)
    rows = max(1, -(-vectors.count() // VECTORS_PER_TILE))
    blocks = max(1, -(-queries.count() // QUERIES_PER_TILE))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.withColumn("row", F.pmod(F.xxhash64("id"), F.lit(rows)).cast("int")).withColumn("block", every(blocks))
    right = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("row", every(rows))
    found = left.groupBy("row", "block").cogroup(right.groupBy("row", "block")).applyInPandas(
        _tile(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search the stored embeddings with every twentieth of them."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
