"""Erasing the messages of people who ask for it, and their words from stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.functions.phone import digits
from pigeon.operators.lookups import add_spam_flag, small_side
from pigeon.operators.messages import good_records
from pigeon.operators.wordcount import count_words
from pigeon.schemas import WORD_COUNT_CSV
from pigeon.streaming.readers import WORD_COUNT_DDL, read_word_count_rows


def with_erasure(records: DataFrame, numbers: DataFrame) -> DataFrame:
    """Add ``erased``: whether one of ``numbers`` (column ``number``, digits only) sent or received the record."""
    asked = small_side(numbers.where(F.length("number") > 0).select("number").distinct())
    for side in ("sender", "recipient"):
        records = records.join(asked.withColumnRenamed("number", f"_{side}"), digits(side) == F.col(f"_{side}"), "left")
    erased = F.col("_sender").isNotNull() | F.col("_recipient").isNotNull()
    return records.withColumn("erased", erased).drop("_sender", "_recipient")


def _corrections(counts: str, request: str) -> str:
    return f"{counts}/batch_id=erased-{request}"


def _complete(spark: SparkSession, path: str) -> bool:
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def erase_numbers(
    spark: SparkSession, stored: str, kept: str, counts: str, numbers: DataFrame, spam_numbers: DataFrame, request: str
) -> None:
    """Erase every message to or from ``numbers``, bad and repeated records included.

    The landed records in ``stored`` that stay are written to the folder ``kept``, which
    is to replace it.  The word counts stored in ``counts`` are corrected by further
    partial rows in a folder named after ``request``.  A step that is complete isn't done
    again, so a rerun finishes what a broken run left and takes nothing out twice, also
    if ``stored`` has been replaced by then.  Each request needs a name of its own.
    """
    records = with_erasure(spark.read.parquet(stored), numbers)
    if not _complete(spark, _corrections(counts, request)):
        gone = count_words(add_spam_flag(good_records(records.where("erased")), spam_numbers))
        gone.withColumn("frequency", -F.col("frequency")).write.mode("overwrite").options(**WORD_COUNT_CSV).csv(_corrections(counts, request))
    if not _complete(spark, kept):
        records.where("not erased").drop("erased").write.mode("overwrite").parquet(kept)


def erased_word_counts(spark: SparkSession, counts: str, request: str) -> DataFrame:
    """Each word count that a request changed: occurrences ``erased`` and ``remaining``."""
    gone = spark.read.schema(WORD_COUNT_DDL).options(header="false", escape='"').csv(_corrections(counts, request))
    changes = gone.withColumns({"erased": -F.col("frequency"), "frequency": F.lit(0)})
    both = read_word_count_rows(spark, counts).withColumn("erased", F.lit(0)).unionByName(changes)
    totals = both.groupBy("word", "spam", "sms_timestamp").agg(F.sum("erased").alias("erased"), F.sum("frequency").alias("remaining"))
    return totals.where(F.col("erased") > 0)
