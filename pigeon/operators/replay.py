"""Repair of raw-topic records that the enrichment set aside.

Producers sometimes spell a column name in another case or with blanks, or write the
send time with blanks or a useless fraction.  Such records lose nothing by being
rewritten, so they can be published again.  A time in exponent notation may have lost
digits, and stays a dead letter, as do records that can't be read at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize, release
from pigeon.functions.sendtime import epoch_seconds_or_null
from pigeon.operators.topics import TOPIC_KEY, raw_dead_letters
from pigeon.payloads import codec
from pigeon.payloads.envelope import csv_record, header_names, parse_records
from pigeon.schemas import RAW_FIELDS, RAW_HEADER

_BLANK_ENDS = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repaired_header(header: Column) -> Column:
    """The header with required columns under their right names.

    A column that is missing takes the first name that differs from its own only in
    ASCII case or white space at the ends.
    """
    names = header_names(F.coalesce(header, F.lit("")))
    plain = F.transform(names, lambda n: F.translate(F.regexp_replace(n, _BLANK_ENDS, ""), _UPPER, _LOWER))
    wanted = F.array(*map(F.lit, RAW_FIELDS))
    return F.array_join(
        F.transform(
            names,
            lambda name, i: F.when(
                F.array_contains(wanted, F.get(plain, i))
                & ~F.array_contains(names, F.get(plain, i))
                & (F.array_position(plain, F.get(plain, i)) == i + 1),
                F.get(plain, i),
            ).otherwise(name),
        ),
        ",",
    )


def repaired_time(text: Column) -> Column:
    """The send time without white space at its ends and without a fraction of zeros."""
    return F.regexp_replace(F.regexp_replace(text, _BLANK_ENDS, ""), r"\.0+\z", "")


def repair_dead_letters(records: DataFrame) -> DataFrame:
    """Every dead letter of raw-topic ``records``: its key, ``reason``, ``value`` and ``repaired``.

    ``repaired`` is a new envelope that the enrichment accepts, NULL for a record
    beyond repair.
    """
    dead = raw_dead_letters(records).select(*TOPIC_KEY, "value", "reason")
    opened = dead.withColumn("_e", codec.decode_envelope("value")).select(
        *TOPIC_KEY,
        "value",
        "reason",
        repaired_header(F.col("_e.schema")).alias("_header"),
        F.col("_e.content").alias("_text"),
        F.col("_e.decoded").alias("_decoded"),
    )
    read = parse_records(opened, "_header", "_text", "_decoded").withColumn("timestamp", repaired_time(F.col("timestamp")))
    good = F.col("error").isNull() & epoch_seconds_or_null("timestamp").isNotNull()
    envelope = codec.encode_envelope(F.lit(RAW_HEADER), csv_record([F.col(c) for c in RAW_FIELDS]))
    return read.select(*TOPIC_KEY, "reason", "value", F.when(good, envelope).alias("repaired"))


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """What earlier runs stored in a folder, nothing if it isn't there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(like.schema).parquet(path) if exists else spark.createDataFrame([], like.schema)


def replay_dead_letters(spark: SparkSession, records: DataFrame, topic: str, published: str, beyond_repair: str) -> None:
    """Publish repaired records to the folder ``published``, the others to ``beyond_repair``.

    Published rows have the ``value`` and ``topic`` that a topic sink takes, and the key and
    reason of the dead letter they replace.  These keys are also the memory of the job: a
    record that is already in one of the folders isn't written again.

    All records are parsed to find the dead letters, which are written once for both folders.
    """
    found, folder = materialize(spark, repair_dead_letters(records), "dead-letters")
    repaired = found.where(F.col("repaired").isNotNull()).select(
        F.lit(topic).alias("topic"), F.col("repaired").alias("value"), F.col("topic").alias("from_topic"), "partition", "offset", "reason"
    )
    lost = found.where(F.col("repaired").isNull()).select(F.col("topic").alias("from_topic"), "partition", "offset", "value", "reason")
    key = ["from_topic", "partition", "offset"]
    for rows, path in ((repaired, published), (lost, beyond_repair)):
        done = _stored(spark, path, rows).select(*key)
        rows.join(done, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
    release(spark, folder)
