"""Sender, recipient and contact-pair reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeon.functions.phone import digits, phone_issue
from pigeon.operators.lookups import country_lookup, small_side, spam_list
from pigeon.operators.travel import great_circle_km, with_previous
from pigeon.plans._shared import messages, tables



def _named_recipient():
    """The recipient digits, NULL when empty (so distinct counts skip them)."""
    return F.when(F.length("recipient_norm") > 0, F.col("recipient_norm"))


def sender_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every sending number (spellings of one number merge)."""
    return (
        messages(spark, folder)
        .where(F.length("sender_norm") > 0)
        .groupBy("sender_norm")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(_named_recipient()).alias("recipients"),
            F.min("sms_timestamp").alias("first_sms"),
            F.max("sms_timestamp").alias("last_sms"),
            F.count_distinct("country").alias("countries"),
            F.max("is_spam").alias("is_spam"),
        )
    )


def top_senders_per_country(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k busiest sending numbers of each country value."""
    per = (
        messages(spark, folder, with_spam=False)
        .where(F.col("country").isNotNull() & (F.length("sender_norm") > 0))
        .groupBy("country", "sender_norm")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.partitionBy("country").orderBy(F.col("messages").desc(), F.col("sender_norm"))
    return (
        per.withColumn("sender_rank", F.row_number().over(w))
        .where(F.col("sender_rank") <= k)
        .select("country", "sender_rank", "sender_norm", "messages")
    )


def bulk_sender_buckets(spark: SparkSession, folder: str, min_messages: int = 20) -> DataFrame:
    """Five-minute buckets in which one sender sent at least min_messages."""
    return (
        messages(spark, folder)
        .where(F.length("sender_norm") > 0)
        .groupBy("sender_norm", "bucket")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(_named_recipient()).alias("recipients"),
            F.max("is_spam").alias("is_spam"),
        )
        .where(F.col("messages") >= min_messages)
    )


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return (
        messages(spark, folder, with_spam=False)
        .where((F.length("sender_norm") > 0) & (F.length("recipient_norm") > 0))
        .groupBy("sender_norm", "recipient_norm")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("sms_timestamp").alias("first_sms"),
            F.max("sms_timestamp").alias("last_sms"),
        )
    )


def sender_recipient_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each number texted each other number, first and last time."""
    return _pairs(spark, folder)


def reply_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different numbers that texted each other in both directions.

    Directed counts are folded onto the unordered pair (a < b) and summed by
    direction, so no self-join is needed.
    """
    p = _pairs(spark, folder).where(F.col("sender_norm") != F.col("recipient_norm"))
    a = F.least("sender_norm", "recipient_norm")
    b = F.greatest("sender_norm", "recipient_norm")
    forward = F.col("sender_norm") == a
    return (
        p.groupBy(a.alias("number_a"), b.alias("number_b"))
        .agg(
            F.sum(F.when(forward, F.col("messages")).otherwise(0)).alias("a_to_b"),
            F.sum(F.when(~forward, F.col("messages")).otherwise(0)).alias("b_to_a"),
        )
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


def recipient_spam_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients that received spam: how much, from how many numbers, when first."""
    spam = F.col("is_spam")
    return (
        messages(spark, folder)
        .where(F.length("recipient_norm") > 0)
        .groupBy("recipient_norm")
        .agg(
            F.count_if(spam).alias("spam_messages"),
            F.count_distinct(F.when(spam, F.col("sender_norm"))).alias("spam_senders"),
            F.count(F.lit(1)).alias("all_messages"),
            F.min(F.when(spam, F.col("sms_timestamp"))).alias("first_spam"),
        )
        .where(F.col("spam_messages") > 0)
    )


def spam_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed spam number: messages sent, recipients and active time range.

    Listed numbers never seen get zero messages.  Messages are aggregated
    per listed sender before the join with the list.
    """
    listed = small_side(spam_list(tables(spark, folder).spam_numbers).select("spam_norm"))
    msgs = messages(spark, folder, with_spam=False)
    sent = (
        msgs.join(listed, msgs["sender_norm"] == listed["spam_norm"], "left_semi")
        .groupBy("sender_norm")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(_named_recipient()).alias("recipients"),
            F.min("sms_timestamp").alias("first_sms"),
            F.max("sms_timestamp").alias("last_sms"),
        )
    )
    return listed.join(sent, listed["spam_norm"] == sent["sender_norm"], "left").select(
        "spam_norm",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("recipients", F.lit(0)).alias("recipients"),
        "first_sms",
        "last_sms",
    )


def spam_match_rule_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Spam flagged by exact raw sender text versus by normalised digits."""
    raw_list = small_side(
        tables(spark, folder).spam_numbers.select(F.col("spamPhoneNo").alias("_raw")).distinct()
    )
    msgs = messages(spark, folder)
    return (
        msgs.join(raw_list, msgs["sender"] == raw_list["_raw"], "left")
        .groupBy(F.col("_raw").isNotNull().alias("raw_match"), F.col("is_spam").alias("digits_match"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("sender").alias("senders"))
    )


def _number_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every sender and recipient value of every landed row, with its role."""
    raw = tables(spark, folder).sms_raw
    return raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("sender").alias("role"), F.col("sender").alias("value")),
                F.struct(F.lit("recipient").alias("role"), F.col("recipient").alias("value")),
            )
        ).alias("v")
    ).select("v.role", "v.value")


def phone_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised numbers written in more than one raw spelling."""
    return (
        _number_values(spark, folder)
        .where(F.col("value").isNotNull())
        .withColumn("number_norm", digits("value"))
        .where(F.length("number_norm") > 0)
        .groupBy("number_norm")
        .agg(
            F.count_distinct("value").alias("spellings"),
            F.count(F.lit(1)).alias("occurrences"),
        )
        .where(F.col("spellings") >= 2)
    )


def phone_number_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sender and recipient values counted by the first problem they show."""
    return (
        _number_values(spark, folder)
        .groupBy("role", phone_issue("value").alias("issue"))
        .agg(F.count(F.lit(1)).alias("value_count"))
    )


def impossible_travel(spark: SparkSession, folder: str, min_km: float = 500, max_kmh: float = 1000) -> DataFrame:
    """Numbers that wrote from two countries too far apart for the time between the messages.

    Such numbers are probably spoofed or cloned.  Only countries with coordinates count.
    """
    places = country_lookup(tables(spark, folder).countries).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(F.col("country").alias("_code"), "latitude", "longitude")
    seen = (
        messages(spark, folder, with_spam=False)
        .where(F.length("sender_norm") > 0)
        .select("sender_norm", "sms_timestamp", "country")
        .distinct()
        .join(small_side(places), F.col("country") == F.col("_code"))
    )
    pairs = with_previous(seen, "sender_norm", "sms_timestamp", ["sms_timestamp", "country", "latitude", "longitude"])
    distance = great_circle_km(F.col("previous.latitude"), F.col("previous.longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.unix_seconds("sms_timestamp") - F.unix_seconds("previous.sms_timestamp")) / 3600
    return (
        pairs.withColumn("distance_km", distance)
        .where((F.col("distance_km") > min_km) & (F.col("distance_km") > max_kmh * hours))
        .select(
            "sender_norm",
            F.col("previous.sms_timestamp").alias("from_timestamp"),
            F.col("previous.country").alias("from_country"),
            F.col("sms_timestamp").alias("to_timestamp"),
            F.col("country").alias("to_country"),
            "distance_km",
        )
    )
