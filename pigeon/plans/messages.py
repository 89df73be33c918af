"""Message volume reports over the deduplicated, valid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeon.functions.text import code_points, text_form, word_count
from pigeon.operators.lookups import add_listing_at, country_lookup, small_side
from pigeon.plans._shared import messages, tables, valid_rows


def messages_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct senders per five-minute bucket and spam flag.

    This is the volume series behind the word counts.  An empty sender digit
    string counts as one sender value.
    """
    return (
        messages(spark, folder)
        .groupBy("bucket", "is_spam")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("sender_norm").alias("senders"),
        )
    )


def _per_country(spark: SparkSession, folder: str) -> DataFrame:
    return (
        messages(spark, folder)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("is_spam").alias("spam_messages"),
        )
    )


def spam_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country value: messages, spam messages, spam share and name.

    Messages are aggregated first, so the lookup join sees one row per
    country value.
    """
    lk = small_side(
        country_lookup(tables(spark, folder).countries).select(
            F.col("country").alias("_code"), F.col("name").alias("country_name")
        )
    )
    per = _per_country(spark, folder)
    return per.join(lk, per["country"] == lk["_code"], "left").select(
        "country",
        "country_name",
        "messages",
        "spam_messages",
        (F.col("spam_messages") / F.col("messages")).alias("spam_share"),
    )


def country_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """One map point per known country with coordinates and messages."""
    lk = small_side(
        country_lookup(tables(spark, folder).countries).where(
            F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        )
    )
    per = _per_country(spark, folder)
    return per.join(lk, "country").select(
        "country", "name", "latitude", "longitude", "messages", "spam_messages"
    )


def busiest_bucket_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """For each country value, its busiest five-minute bucket (earliest on ties)."""
    per = messages(spark, folder, with_spam=False).groupBy("country", "bucket").agg(
        F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("country").orderBy(F.col("messages").desc(), F.col("bucket"))
    return (
        per.withColumn("_rank", F.row_number().over(w))
        .withColumn("total_messages", F.sum("messages").over(Window.partitionBy("country")))
        .where(F.col("_rank") == 1)
        .select("country", "bucket", "messages", "total_messages")
    )


def content_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Message count, text length profile and word total per spam flag."""
    df = messages(spark, folder).withColumn("_len", code_points("content"))
    return df.groupBy("is_spam").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("_len").alias("avg_length"),
        F.min("_len").alias("min_length"),
        F.max("_len").alias("max_length"),
        F.sum(word_count("content")).cast("long").alias("words"),
    )


def content_length_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per spam flag.

    A mergeable quantile summary per task; relative rank error 1/accuracy.
    """
    df = messages(spark, folder).where(F.col("content").isNotNull())
    q = F.percentile_approx(code_points("content"), [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("is_spam").agg(q.alias("_q")).select(
        "is_spam",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def unmatched_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Country values of valid rows that match no lookup code, with counts.

    Rows are aggregated per country value before the anti-join, so the join
    sees a few hundred rows whatever the volume.  NULL is its own row.
    """
    per = (
        valid_rows(spark, folder)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(F.when(F.length("sender_norm") > 0, F.col("sender_norm"))).alias(
                "senders"
            ),
        )
    )
    codes = small_side(tables(spark, folder).countries.select(F.col("country").alias("_code")).distinct())
    return per.join(codes, per["country"] == codes["_code"], "left_anti")


def stratified_message_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of messages, proportional in every country.

    Each message is kept when a hash of (seed, source_file, record_no) falls
    below ``fraction``: the same seed keeps the same rows whatever the
    partitioning, and no data moves between tasks.
    """
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), "source_file", "record_no"), F.lit(scale)) / F.lit(
        float(scale)
    )
    return (
        messages(spark, folder, with_spam=False)
        .where(u < fraction)
        .select("source_file", "record_no", "country", "sender", "content")
    )


def repeated_content_campaigns(
    spark: SparkSession, folder: str, min_senders: int = 3
) -> DataFrame:
    """Texts sent by many different numbers: spam campaigns over several senders.

    Two-level aggregation: first per (text form, sender), then per form, so
    a campaign text sent millions of times is summed in partial aggregates
    and never gathered into one task.
    """
    df = (
        messages(spark, folder)
        .where(F.col("content").isNotNull())
        .withColumn("text_form", text_form("content"))
        .where(F.length("text_form") > 0)
    )
    per_sender = df.groupBy("text_form", "sender_norm").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("is_spam").cast("int")).alias("_spam"),
        F.min("sms_timestamp").alias("_first"),
    )
    named = F.length("sender_norm") > 0
    return (
        per_sender.groupBy("text_form")
        .agg(
            F.count_if(named).alias("senders"),
            F.sum("_n").alias("messages"),
            F.count_if(named & (F.col("_spam") == 1)).alias("listed_senders"),
            F.min("_first").alias("first_sms"),
        )
        .where(F.col("senders") >= min_senders)
    )


def spam_flag_at_send_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each message flagged by the spam list as it stood when the message was sent."""
    flagged = add_listing_at(messages(spark, folder, with_spam=False), tables(spark, folder).spam_listings)
    return flagged.select("source_file", "record_no", "sender_norm", "sms_timestamp", "listed_at", "is_spam")


def country_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Messages from each country to each recipient's home country, NULL where unknown.

    A number's home is the country that it sends from most often, ties going to the
    first by code point.  Messages are added up per recipient and country before they
    meet the homes, so a busy recipient brings a few hundred rows.
    """
    codes = small_side(tables(spark, folder).countries.select(F.col("country").alias("known")).distinct())
    sent = messages(spark, folder).join(codes, F.col("country") == F.col("known"), "left")
    counts = [F.sum("messages").alias("messages"), F.sum("spam_messages").alias("spam_messages")]
    homes = (
        sent.where((F.length("sender_norm") > 0) & F.col("known").isNotNull())
        .groupBy(F.col("sender_norm").alias("number"), "known")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy("number")
        .agg(F.min(F.struct(-F.col("times"), "known"))["known"].alias("to_country"))
    )
    received = sent.groupBy("recipient_norm", F.col("known").alias("from_country")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_spam").alias("spam_messages")
    )
    flows = received.join(homes, F.col("recipient_norm") == F.col("number"), "left")
    return flows.groupBy("from_country", "to_country").agg(*counts)
