"""Order-dependent scans done in parallel.

A running maximum over a total order is the classic operator that tempts a
single, unpartitioned window.  Here it is a two-pass parallel scan: rows are
range-partitioned on the order, each task scans its own range, and the
maxima of earlier ranges (one value per task) are carried in afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pigeon.config import materialize


def _scan_partition(value: str, out: str):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carried = None
        for pdf in batches:
            v = pdf[value].astype("float64")
            prev = v.cummax().shift(1)
            if carried is not None:
                prev = prev.fillna(carried).clip(lower=carried)
            if len(v):
                top = v.max()
                carried = top if carried is None else max(carried, top)
            pdf[out] = prev.astype("Int64")
            pdf["_part"] = pid
            yield pdf

    return scan


def running_max_before(
    spark: SparkSession,
    df: DataFrame,
    order: list[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before each row.

    ``order`` must identify rows uniquely.  The first row gets NULL.  The
    per-task results are written to the shared checkpoint folder so that
    both passes see exactly the same ranges.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType(
        df.schema.fields
        + [T.StructField(out, T.LongType()), T.StructField("_part", T.IntegerType())]
    )
    scanned, _ = materialize(
        spark,
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .mapInPandas(_scan_partition(value, out), schema),
        "running-max",
    )
    # One row per task: the largest value of every earlier range.
    ranges = scanned.groupBy("_part").agg(F.max(value).alias("_top"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("_part", F.max("_top").over(earlier).alias("_before"))
    return (
        scanned.join(F.broadcast(carried), "_part")
        .withColumn(out, F.greatest(F.col(out), F.col("_before")))
        .drop("_part", "_before")
    )
