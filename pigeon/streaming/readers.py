"""Reading back what the streaming jobs wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.operators.wordcount import sum_partial_counts
from pigeon.schemas import WORD_COUNT, WORD_COUNT_CSV

WORD_COUNT_DDL = "word STRING, spam BOOLEAN, sms_timestamp TIMESTAMP, frequency INT"


def read_word_count_rows(spark: SparkSession, output: str, partial: bool = True) -> DataFrame:
    """The word-count rows written to ``output`` (header-less CSV)."""
    reader = spark.read.schema(WORD_COUNT_DDL).options(header="false", escape='"')
    if partial:
        df = reader.csv(f"{output}/batch_id=*")
    else:
        df = reader.csv(output)
    return df.select(*[f.name for f in WORD_COUNT.fields])


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Word counts of a streaming word-count output, partial rows summed.

    A count that corrections have brought to zero is left out.
    """
    return sum_partial_counts(read_word_count_rows(spark, output)).where("frequency <> 0")


def store_relisting(moved: DataFrame, output: str, since: dt.datetime) -> None:
    """Apply corrections (word, sms_timestamp, moved) to the word counts stored in ``output``.

    They are stored as further partial rows, taken from the non-spam and added to the
    spam counts, in a folder of their own.  Running this again for the same ``since``
    replaces that folder, so nothing is corrected twice.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("spam"), F.lit(n).alias("sign")) for s, n in ((False, -1), (True, 1))]))
    rows = moved.select("word", "sms_timestamp", "moved", sides.alias("side")).select(
        "word", "side.spam", "sms_timestamp", (F.col("moved") * F.col("side.sign")).cast("int").alias("frequency")
    )
    name = since.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    rows.write.mode("overwrite").options(**WORD_COUNT_CSV).csv(f"{output}/batch_id=relisted-{name}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table written by a streaming file sink."""
    return spark.read.parquet(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows of ``batch_id=N`` folders, without the batch id."""
    return spark.read.parquet(path).drop("batch_id")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the largest batch id per key (current totals of updates)."""
    return df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), "batch_id").alias("_v")).select(*keys, "_v.*").drop("batch_id")
