"""Word reports: what spam and non-spam senders write, per time bucket."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeon.functions.sendtime import bucket_start, hour_start
from pigeon.functions.text import has_word, words
from pigeon.operators.lookups import add_spam_flag, newly_listed, small_side
from pigeon.operators.wordcount import count_words
from pigeon.operators.wordsets import telling_word_sets
from pigeon.plans._shared import messages, tables, valid_rows, with_one_row

# Listings after the day of traffic correct that day's counts.
RELISTED_SINCE = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)


def _spam_flagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return add_spam_flag(valid_rows(spark, folder), t.spam_numbers)


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Which words spam and non-spam senders use in each five minutes.

    All valid landed rows count, repeated rows included.  One row per (word,
    spam, bucket start) with the number of occurrences.
    """
    return count_words(_spam_flagged_rows(spark, folder))


def _word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per (word, spam) over the whole period."""
    return (
        batch_word_count(spark, folder)
        .groupBy("word", "spam")
        .agg(F.sum("frequency").alias("total"))
    )


def hourly_word_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute word counts rolled up to hours, per word and spam flag."""
    occ = _spam_flagged_rows(spark, folder).select(
        F.col("is_spam").alias("spam"),
        hour_start("sms_timestamp").alias("hour_start"),
        F.explode(words("content")).alias("word"),
    )
    return occ.groupBy("word", "spam", "hour_start").agg(
        F.count(F.lit(1)).alias("frequency")
    )


def top_words_per_bucket(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each (spam, five-minute bucket).

    Ties go to the smaller word.  The rank filter lets Spark keep only the
    top k per group in each task before the shuffle.
    """
    counts = batch_word_count(spark, folder)
    w = Window.partitionBy("spam", "sms_timestamp").orderBy(
        F.col("frequency").desc(), F.col("word").asc()
    )
    return (
        counts.withColumn("word_rank", F.row_number().over(w))
        .where(F.col("word_rank") <= k)
        .select("spam", "sms_timestamp", "word_rank", "word", "frequency")
    )


def top_spam_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent words over the whole period, per spam flag."""
    totals = _word_totals(spark, folder)
    spam_totals = totals.groupBy("spam").agg(F.sum("total").alias("_all"))
    w = Window.partitionBy("spam").orderBy(F.col("total").desc(), F.col("word").asc())
    top = totals.withColumn("word_rank", F.row_number().over(w)).where(
        F.col("word_rank") <= k
    )
    return top.join(F.broadcast(spam_totals), "spam").select(
        "spam",
        "word_rank",
        "word",
        "total",
        (F.col("total") / F.col("_all")).alias("share"),
    )


def word_spam_log_odds(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Smoothed log ratio of a word's spam and non-spam frequencies.

    log_odds = ln((s + 1) / (S + V)) - ln((h + 1) / (H + V)), where s and h
    count the word in spam and non-spam messages, S and H all words, and V
    the distinct words.  Positive values lean to spam.
    """
    per_word = _word_totals(spark, folder).groupBy("word").agg(
        F.sum(F.when(F.col("spam"), F.col("total")).otherwise(0)).alias("spam_count"),
        F.sum(F.when(~F.col("spam"), F.col("total")).otherwise(0)).alias("ham_count"),
    )
    glob = per_word.agg(
        F.sum("spam_count").alias("_S"),
        F.sum("ham_count").alias("_H"),
        F.count(F.lit(1)).alias("_V"),
    )
    return (
        with_one_row(per_word.where(F.col("spam_count") + F.col("ham_count") >= min_count), glob)
        .select(
            "word",
            "spam_count",
            "ham_count",
            (
                F.ln((F.col("spam_count") + 1) / (F.col("_S") + F.col("_V")))
                - F.ln((F.col("ham_count") + 1) / (F.col("_H") + F.col("_V")))
            ).alias("log_odds"),
        )
    )


def word_burst_detection(
    spark: SparkSession, folder: str, min_count: int = 20, factor: float = 5.0
) -> DataFrame:
    """Words whose count in a bucket jumps far above their usual rate.

    c(w, b) is the word's count in bucket b, spam and non-spam together;
    its usual rate is its total over B, the number of buckets with any word.
    A row is kept when c >= min_count and c >= factor * mean.
    """
    counts = batch_word_count(spark, folder)
    per_bucket = counts.groupBy("word", "sms_timestamp").agg(
        F.sum("frequency").alias("frequency"),
        F.sum(F.when(F.col("spam"), F.col("frequency")).otherwise(0)).alias("_spam"),
    )
    with_words = valid_rows(spark, folder).where(has_word("content"))
    buckets = with_words.agg(F.count_distinct(bucket_start("sms_timestamp")).alias("_B"))
    by_word = Window.partitionBy("word")
    df = with_one_row(per_bucket, buckets).withColumn(
        "_mean", F.sum("frequency").over(by_word) / F.col("_B")
    )
    return df.where(
        (F.col("frequency") >= min_count) & (F.col("frequency") >= factor * F.col("_mean"))
    ).select(
        "word",
        "sms_timestamp",
        F.col("frequency").cast("long").alias("frequency"),
        (F.col("frequency") / F.col("_mean")).alias("ratio"),
        (F.col("_spam") / F.col("frequency")).alias("spam_share"),
    )


def word_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When each word first and last appears, in how many buckets, how often."""
    counts = batch_word_count(spark, folder)
    return counts.groupBy("word").agg(
        F.min("sms_timestamp").alias("first_bucket"),
        F.max("sms_timestamp").alias("last_bucket"),
        F.count_distinct("sms_timestamp").alias("buckets"),
        F.sum("frequency").cast("long").alias("frequency"),
        F.sum(F.when(F.col("spam"), F.col("frequency")).otherwise(0)).cast("long").alias("spam_frequency"),
    )


def word_count_relisting(spark: SparkSession, folder: str, since: dt.datetime = RELISTED_SINCE) -> DataFrame:
    """Word occurrences that turn from non-spam to spam by listings later than ``since``.

    One row per word and bucket.  ``streaming.readers.store_relisting`` applies them to
    stored word counts.
    """
    new = small_side(newly_listed(tables(spark, folder).spam_listings, since))
    rows = valid_rows(spark, folder)
    occ = rows.join(new, rows["sender_norm"] == new["new_norm"], "left_semi").select(
        F.explode(words("content")).alias("word"), bucket_start("sms_timestamp").alias("sms_timestamp")
    )
    return occ.groupBy("word", "sms_timestamp").agg(F.count(F.lit(1)).alias("moved"))


def spam_filter_rules(spark: SparkSession, folder: str, min_share: float = 0.01, min_precision: float = 0.75) -> DataFrame:
    """Filter rules for gateways: the smallest sets of up to three words that give spam away."""
    found = telling_word_sets(spark, messages(spark, folder), "is_spam", min_share, min_precision)
    return found.select(
        F.array_join("words", " ").alias("words"), "messages", F.col("marked_messages").alias("spam_messages"),
        F.col("share").alias("spam_share"), "precision",
    )
