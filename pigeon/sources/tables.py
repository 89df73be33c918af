"""Access to the stored tables of one folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables that grow with the data; the others are fixed-size lookups.
GROWING_TABLES = frozenset({"sms_raw", "raw_topic", "enriched_topic", "employees"})


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Give a scan at least ``min_partitions`` partitions.

    Large inputs arrive in many splits and are left alone.  A scan that
    yields fewer splits than the cluster has cores (a single small file)
    would otherwise run all per-row work (regular expressions, payload
    decoding) in a few tasks, so it is spread round-robin first.
    """
    if df.isStreaming:
        return df
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the scan as is.
        return df
    if splits >= min_partitions:
        return df
    return df.repartition(min_partitions)


class Tables:
    """The tables kept in one folder, read lazily by name.

    ``Tables(spark, "/data/sms").sms_raw`` reads ``/data/sms/sms_raw.parquet``.
    Nothing is read until a query runs, and Spark prunes the columns and
    pushes filters into each scan.  Growing tables are spread over at least
    as many partitions as the session's default parallelism.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if name in GROWING_TABLES:
            df = spread(df, self.spark.sparkContext.defaultParallelism)
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
