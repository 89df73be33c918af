"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output over its share
of the input.  Every document is repeated a Poisson-distributed number of times
with that mean.  The number comes from inverting the distribution at a uniform
value hashed from the document's id, so a rerun, or another cluster, draws the
same copies.  The copies are then shuffled globally by a hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.operators.lookups import small_side


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) hashed from the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) / float(2**53)


def poisson_table(rate: float) -> np.ndarray:
    """Cumulative Poisson probabilities of 0, 1, 2 ... up to where nothing measurable is left.

    The terms are multiplied up as logarithms, because the first one vanishes for large means.
    """
    most = int(rate + 12 * np.sqrt(rate) + 40)
    with np.errstate(divide="ignore"):
        steps = np.log(rate / np.arange(1, most + 1))
    return np.cumsum(np.exp(np.cumsum(np.concatenate([[-rate], steps]))))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """Replace the ``rate`` of each source by its distribution's table, ``below``."""

    def run(batches):
        for batch in batches:
            tables = [poisson_table(rate) for rate in batch.column(1).to_pylist()]
            yield pa.record_batch({"source": batch.column(0), "below": pa.array(tables, pa.list_(pa.float64()))})

    kind = rates.schema["source"].dataType.simpleString()
    return rates.select("source", "rate").mapInArrow(run, f"source {kind}, below array<double>")


def poisson_count(below: Column, at: Column) -> Column:
    """Smallest n whose cumulative probability in the table ``below`` exceeds ``at``."""
    return F.size(F.filter(below, lambda p: p <= at))


def repetition_rates(docs: DataFrame, weights: DataFrame, size: float = 1.0) -> DataFrame:
    """Mean repetitions per source so that the output holds ``size`` times the rows.

    ``weights`` has (source, weight); weights need not add up to one.  A source
    without a positive weight gets rate zero.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    weighted = counts.join(
        weights.select(F.col("source").alias("s"), F.col("weight").cast("double").alias("weight")), F.col("source").eqNullSafe(F.col("s")), "left"
    ).withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    totals = weighted.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weights"))
    rate = F.col("weight") / F.col("all_weights") * F.col("all_rows") * size / F.col("rows")
    return weighted.crossJoin(F.broadcast(totals)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights that flatten the sources' sizes: rows to the power ``exponent``."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 0, copy_col: str | None = "copy") -> DataFrame:
    """Repeat each document by its source's rate and shuffle all copies.

    Returns the columns of ``docs``, then the number of the copy (from 1), named
    ``copy_col`` with underscores added while ``docs`` has such a column; without
    ``copy_col`` it is left out.  A null source is a source of its own.  Documents
    with equal ids and texts are drawn alike, and a draw of zero leaves a document
    out, as the target weights ask for.

    The shuffle deals the copies to partitions by a hash and orders each partition
    by another, so the documents are read once.
    """
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    while copy_col and copy_col.lower() in (c.lower() for c in docs.columns):
        copy_col += "_"
    tables = poisson_tables(repetition_rates(docs, weights, size)).select(F.col("source").alias("rated"), "below")
    drawn = docs.alias("d").join(small_side(tables).alias("r"), F.col("d.source").eqNullSafe(F.col("r.rated")))
    draw = uniform(F.lit(seed), F.col("d.doc_id"), F.col("d.text"))
    copies = drawn.select(F.struct(*columns).alias("row"), draw.alias("draw"), poisson_count(F.col("r.below"), draw).alias("copies"))
    return (
        copies.where("copies > 0")
        .select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "draw", "copy"))
        .repartition("place")
        .sortWithinPartitions("place", "row.doc_id")
        .select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the stored corpus so that large sources weigh by the root of their size."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix(docs, tempered_weights(docs))
