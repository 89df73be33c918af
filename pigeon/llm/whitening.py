"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The covariance of the vectors is never formed.  Starting from a random direction,
products of the centred rows X with a direction v and of their transpose with a
unit column u alternate; they give orthonormal directions and columns between
which X is a small bidiagonal matrix.  Its singular values and vectors yield the
components and their deviations.

A column has one entry per row of X and is never stored: each one is X times a
known direction, so tasks recompute its entries from their own rows.  Columns and
directions are orthogonalised against all earlier ones, columns twice: once in each
of the two distributed products of a step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize
from pigeon.llm.vectors import blocks, dimensions, finite, in_parts, matrix, summed

SCALE = 256
# A component has converged when its residual is this small beside the largest deviation.
CONVERGED = 1e-13
# Deviations this small beside the largest one are rounding errors, not components.
VANISHING = 1e-10


def bidiagonalise(centred: DataFrame, sums, width: int, wanted: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values of the centred rows, and their right singular vectors as columns.

    ``sums(df, add, like)`` adds up ``add(rows)`` over all centred rows.
    """
    start = np.random.default_rng(seed).normal(size=width)
    v = start / np.linalg.norm(start)
    directions, sources, back = np.zeros((3, width, 0))
    alphas, betas = [], []
    while True:
        directions = np.column_stack([directions, v])
        # X v, freed from the columns found before.
        k = sources.shape[1]
        given = np.column_stack([sources, v])
        inner = sums(centred, lambda x: (lambda y: y.T @ y[:, -1])(x @ given), np.zeros(k + 1))
        source = v - sources @ inner[:k]
        # X' u for that column u, with what rounding left of the earlier columns.
        given = np.column_stack([sources, source])

        def both(x):
            columns = x @ given
            return np.concatenate([columns.T @ columns[:, -1], x.T @ columns[:, -1]])

        found = sums(centred, both, np.zeros(k + 1 + width))
        left, image = found[:k], found[k + 1 :]
        alpha = float(np.sqrt(max(0.0, found[k] - left @ left)))
        if alpha <= VANISHING * max([*alphas, np.sqrt(inner[k]), 1e-300]):
            alphas.append(0.0)
            residual = 0.0
        else:
            sources = np.column_stack([sources, (source - sources @ left) / alpha])
            back = np.column_stack([back, (image - back @ left) / alpha])
            alphas.append(alpha)
            v = back[:, -1] - alpha * v
            for _ in range(2):
                v = v - directions @ (directions.T @ v)
            residual = float(np.linalg.norm(v))
        small = np.diag(alphas) + np.diag(betas, 1)
        ends, values, turned = np.linalg.svd(small)
        missing = residual * np.abs(ends[-1, :wanted])
        full = len(alphas) == width or residual <= VANISHING * values[0]
        if full or (len(alphas) > wanted and missing.max() <= CONVERGED * values[0]):
            return values[:wanted], directions @ turned[:wanted].T
        betas.append(residual)
        v = v / residual


@dataclass
class Whitening:
    """Fitted means, components (unit columns) and their variances."""

    rows: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def transform(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.totals / self.rows) @ self.components / np.sqrt(self.variances)


def fit_whitening(spark: SparkSession, distinct: DataFrame, components: int = 4) -> Whitening | None:
    """Fit to a table of distinct whole-number vectors (one column, ``x``).

    Returns None without rows.  There are fewer components where the vectors vary
    in fewer dimensions, and none for a single vector.
    """
    distinct, _ = materialize(spark, distinct, "whitening-rows")
    rows, width = distinct.count(), dimensions(distinct, "x")
    if not rows or not width:
        return None
    table = in_parts(distinct, rows)
    totals = summed(table, lambda b: matrix(b.column(0), width).astype(np.int64).sum(axis=0), width, np.zeros(width, np.int64))
    mean = totals / rows

    def sums(df, add, like):
        return summed(df, lambda block: add(matrix(block.column(0), width) - mean), width, like)

    whole = float(sums(table, lambda x: np.array([(x * x).sum()]), np.zeros(1))[0])
    if not whole:
        return Whitening(rows, totals, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    values, found = bidiagonalise(table, sums, width, min(components, width))
    kept = values > VANISHING * values[0]
    values, found = values[kept], found[:, kept]
    # Of the two directions, take the one whose largest entry is positive.
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    fitted = Whitening(rows, totals, found, values**2 / rows, values**2 / whole, 0.0)
    scaled = found / np.sqrt(fitted.variances)
    after = sums(table, lambda x: (lambda y: y.T @ y)(x @ scaled), np.zeros((len(values), len(values)))) / rows
    fitted.identity_error = float(np.abs(after - np.eye(len(values))).max())
    return fitted


def deviations(rows: np.ndarray, fitted: Whitening) -> pa.Array:
    """Exact squared distance of each row from the mean, times the squared number of rows.

    Null where it exceeds a long.
    """
    about = ((rows.astype(np.float64) * fitted.rows - fitted.totals) ** 2).sum(axis=1)
    exact = ((rows * fitted.rows - fitted.totals) ** 2).sum(axis=1)
    return pa.array(exact, pa.int64(), mask=about >= 2.0**63 * (1 - 1e-9))


def whiten(
    spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4
) -> tuple[DataFrame, Whitening | None]:
    """Return (id, component, deviation, whitened) per usable vector and component, and the fit.

    Components are scaled by 256 and rounded down; each distinct result weighs once
    in the fit, however often it occurs.  Vectors that are null or hold null or
    non-finite entries are left out; shorter ones count as ending in zeros.
    Repeated rows and null ids come back as they are.  Without two different
    vectors there are no components and no rows.
    """
    scaled = vectors.where(finite(vector_col)).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"),
    )
    longest = dimensions(scaled, "x")
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))
    scaled = scaled.select("id", F.concat("x", zeros).alias("x"))
    fitted = fit_whitening(spark, scaled.select("x").distinct(), components)
    schema = "id long, component int, deviation long, whitened double"
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], schema), fitted
    width, count = fitted.components.shape

    def transformed(batches):
        for block in blocks(batches, width):
            rows = matrix(block.column(1), width)
            every = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.record_batch(
                {
                    "id": block.column(0).take(every),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows)),
                    "deviation": deviations(rows.astype(np.int64), fitted).take(every),
                    "whitened": fitted.transform(rows).ravel(),
                }
            )

    return scaled.mapInArrow(transformed, schema), fitted


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leading whitened components of the stored embeddings."""
    found, fitted = whiten(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    shares = [float(x) for x in fitted.explained] if fitted else []
    return found.select(
        F.col("id").alias("vec_id"),
        "component",
        F.lit(fitted.rows if fitted else None).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, shares or [0.0])), F.col("component")).alias("explained"),
        F.lit(fitted.identity_error if fitted else None).cast("double").alias("identity_error"),
    )
