"""Mergeable summaries: distinct counts and heavy hitters.

Distinct counts use Spark's HyperLogLog sketches (Apache DataSketches):
per-group sketches are small binaries that can be stored and merged later
without rereading the messages.  Heavy hitters use a Misra-Gries summary
with a fixed number of counters per task, merged across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketch size: 2^16 registers, about 0.4% standard error; small groups stay
# in the sketch's exact coupon mode.
HLL_LG_K = 16


def distinct_sketch(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: a HyperLogLog sketch of the distinct values of ``c``.

    Values are prefixed so that an empty string is counted like any other
    value (NULLs are ignored).
    """
    v = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_agg(F.concat(F.lit("v:"), v), lg_k)


def merged_estimate(sketch: Column | str) -> Column:
    """Aggregate: the distinct-count estimate of the union of stored sketches."""
    s = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.hll_sketch_estimate(F.hll_union_agg(s, True))


def estimate(sketch: Column | str) -> Column:
    """The distinct-count estimate of one sketch, as a double."""
    s = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.hll_sketch_estimate(s).cast("double")


def _misra_gries(keys: list[str], k: int):
    """Per task: a Misra-Gries summary of (key..., item) occurrences.

    Keeps at most 2k counters per key value; when a summary grows past that
    it is cut back to k by subtracting the (k+1)-th largest count, so each
    count underestimates the truth by at most (occurrences seen) / (k + 1).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[tuple, dict] = {}

        def prune(counts: dict) -> dict:
            if len(counts) <= k:
                return counts
            cut = sorted(counts.values(), reverse=True)[k]
            return {w: c - cut for w, c in counts.items() if c > cut}

        for pdf in batches:
            grouped = pdf.groupby(keys + ["item"], dropna=False).size()
            for idx, n in grouped.items():
                key, item = tuple(idx[:-1]), idx[-1]
                counts = summaries.setdefault(key, {})
                counts[item] = counts.get(item, 0) + int(n)
                if len(counts) > 2 * k:
                    summaries[key] = prune(counts)
        rows = []
        for key, counts in summaries.items():
            for item, c in prune(counts).items():
                rows.append((*key, item, c))
        yield pd.DataFrame(rows, columns=keys + ["item", "count"])

    return run


def heavy_hitters(
    occurrences: DataFrame, keys: list[str], item: str, k: int = 999, top: int = 20
) -> DataFrame:
    """Up to ``top`` most frequent items per key value, with estimated counts.

    ``k`` counters per summary bound each estimate's error by N / (k + 1),
    where N is the key value's number of occurrences.  Per-task summaries
    are merged by summing counts and cutting back to k again, which keeps
    the same bound.  Returns keys, item, estimate.
    """
    fields = [occurrences.schema[c] for c in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [T.StructField("item", T.StringType()), T.StructField("count", T.LongType())]
    )
    per_task = occurrences.select(*keys, F.col(item).alias("item")).mapInPandas(
        _misra_gries(keys, k), schema
    )
    merged = per_task.groupBy(*keys, "item").agg(F.sum("count").alias("count"))
    by_key = Window.partitionBy(*keys).orderBy(F.col("count").desc(), F.col("item"))
    # Up to 1000 ranks Spark keeps only the best rows of each task before the shuffle.
    ranked = merged.withColumn("_rank", F.row_number().over(by_key)).where(F.col("_rank") <= k + 1)
    cut = F.max(F.when(F.col("_rank") == k + 1, F.col("count"))).over(Window.partitionBy(*keys))
    return (
        ranked.withColumn("_cut", cut)
        .where(F.col("_rank") <= top)
        .select(
            *keys,
            F.col("item"),
            (F.col("count") - F.coalesce(F.col("_cut"), F.lit(0))).cast("double").alias("estimate"),
        )
        .where(F.col("estimate") > 0)
    )
