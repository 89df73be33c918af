"""Streaming jobs: a stream gives the batch answer, and restarts lose or repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F


def segments(spark, table_path, folder, parts=3):
    """Write a stored topic table as ``parts`` files, split by offset."""
    t = spark.read.parquet(table_path)
    by_offset = Window.partitionBy("topic", "partition").orderBy("offset")
    cuts = t.withColumn("_part", F.ntile(parts).over(by_offset))
    for p in range(1, parts + 1):
        cuts.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(f"{folder}/seg{p}")
    return [f"{folder}/seg{p}" for p in range(1, parts + 1)]


def copy_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_topic_pattern_matches_whole_names(spark):
    from pigeon.sources.topics import topic_matches

    df = spark.createDataFrame([("sms-raw",), ("sms-raw-replay",), ("xsms-raw",)], "topic string")
    assert [r.topic for r in df.where(topic_matches("sms-raw")).collect()] == ["sms-raw"]
    assert sorted(r.topic for r in df.where(topic_matches("sms-raw.*")).collect()) == ["sms-raw", "sms-raw-replay"]
