"""Approximate reports from mergeable summaries, cheap at any volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.functions.text import words
from pigeon.functions.sendtime import hour_start
from pigeon.operators.sketches import distinct_sketch, estimate, heavy_hitters, merged_estimate
from pigeon.operators.topics import good_enriched_records
from pigeon.plans._shared import messages, tables
from pigeon.sources.topics import topic_matches


def sender_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Per (bucket, spam flag): a sketch of the distinct sending numbers.

    Store these to estimate senders over any set of buckets later with
    ``merged_estimate``, without rereading the messages.
    """
    return (
        messages(spark, folder)
        .groupBy("bucket", "is_spam")
        .agg(distinct_sketch("sender_norm").alias("senders_sketch"))
    )


def approx_distinct_senders_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per five-minute bucket and spam flag."""
    return sender_sketches(spark, folder).select(
        "bucket", "is_spam", estimate("senders_sketch").alias("senders_estimate")
    )


def approx_distinct_words_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size of each country value's messages."""
    m = messages(spark, folder, with_spam=False)
    occ = m.select("country", F.explode_outer(words("content")).alias("word"))
    return occ.groupBy("country").agg(
        estimate(distinct_sketch("word")).alias("words_estimate")
    ).select("country", F.coalesce("words_estimate", F.lit(0.0)).alias("words_estimate"))


def approx_top_words(
    spark: SparkSession, folder: str, pattern: str = "sms-enriched", top: int = 20, counters: int = 999
) -> DataFrame:
    """Heavy-hitter words of spam and non-spam enriched messages.

    Each estimate is within N / (counters + 1) of the true count, N being
    the occurrences of that spam value.
    """
    recs = good_enriched_records(tables(spark, folder).enriched_topic.where(topic_matches(pattern)))
    occ = recs.select(F.col("is_spam").alias("spam"), F.explode(words("content")).alias("word"))
    hh = heavy_hitters(occ, ["spam"], "word", k=counters, top=top)
    return hh.select("spam", F.col("item").alias("word"), "estimate")


def hourly_senders_from_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per hour and spam flag, merged from the
    stored five-minute sender sketches.

    The five-minute sketches are written once to the shared checkpoint
    folder (as a job would keep them) and the hourly figures are unions of
    those sketches: no message is read again, and the estimate is that of
    the hour's distinct senders, not a sum of five-minute counts.
    """
    from pigeon.config import materialize

    stored, _ = materialize(spark, sender_sketches(spark, folder), "sender-sketches")
    return stored.groupBy(hour_start("bucket").alias("hour_start"), "is_spam").agg(
        merged_estimate("senders_sketch").cast("double").alias("senders_estimate"),
        F.count(F.lit(1)).alias("buckets"),
    )
