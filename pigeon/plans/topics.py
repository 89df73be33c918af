"""Reports over the stored raw and enriched message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import work_dir
from pigeon.payloads import codec
from pigeon.functions.phone import digits
from pigeon.functions.sendtime import hour_start, parse_send_time
from pigeon.operators.lookups import add_spam_flag, country_lookup, small_side
from pigeon.operators.replay import replay_dead_letters
from pigeon.operators.topics import (
    decode_enriched_records,
    parse_raw_records,
    raw_record_reason,
)
from pigeon.payloads.envelope import header_names
from pigeon.plans._shared import tables
from pigeon.schemas import RAW_FIELDS
from pigeon.sources.topics import topic_matches

RAW_TOPIC = "sms-raw"
ENRICHED_TOPIC = "sms-enriched"


def _raw(spark, folder, pattern=None):
    df = tables(spark, folder).raw_topic
    return df.where(topic_matches(pattern)) if pattern else df


def _enriched(spark, folder, pattern=None):
    df = tables(spark, folder).enriched_topic
    return df.where(topic_matches(pattern)) if pattern else df


def raw_envelope_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw-topic record, unpacked and parsed, with the error if bad."""
    return parse_raw_records(_raw(spark, folder)).select(
        "topic", "partition", "offset", *RAW_FIELDS, "error"
    )


def raw_topic_header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV headers producers put in raw envelopes, and how often."""
    # Only the envelope is unpacked; the CSV text in it needs no parsing here.
    unpacked = _raw(spark, folder).select(codec.decode_envelope("value").alias("_e")).where("_e.decoded")
    per = unpacked.groupBy(F.coalesce("_e.schema", F.lit("")).alias("header")).agg(
        F.count(F.lit(1)).alias("records")
    )
    names = header_names(F.col("header"))
    wanted = F.array(*[F.lit(f) for f in RAW_FIELDS])
    return per.select(
        "header",
        "records",
        (F.size(F.array_intersect(names, wanted)) == len(RAW_FIELDS)).alias("complete"),
        F.size(F.filter(names, lambda n: ~F.array_contains(wanted, n))).alias("extra_columns"),
    )


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition of both topic tables: counts, offsets, publish times."""
    t = tables(spark, folder)
    cols = ["topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("_null")]
    both = t.raw_topic.select(F.lit("raw_topic").alias("source"), *cols).unionByName(
        t.enriched_topic.select(F.lit("enriched_topic").alias("source"), *cols)
    )
    return (
        both.groupBy("source", "topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_publish"),
            F.max("timestamp").alias("last_publish"),
            F.count_if("_null").alias("null_values"),
        )
        .select(
            "source", "topic", "partition", "records", "min_offset", "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
            "first_publish", "last_publish", "null_values",
        )
    )


def enriched_topic_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched-topic records the word count must skip, with the reason."""
    return (
        decode_enriched_records(_enriched(spark, folder))
        .where(F.col("bad_reason").isNotNull())
        .select("topic", "partition", "offset", F.col("bad_reason").alias("reason"))
    )


def _decoded(spark, folder, pattern=None):
    return decode_enriched_records(_enriched(spark, folder, pattern)).where(F.col("decoded"))


def enriched_topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched-topic records decoded into the flat message table."""
    return _decoded(spark, folder).select(
        "topic", "partition", "offset",
        "sender", "recipient", "sender_norm", "recipient_norm", "sms_timestamp",
        "processed_timestamp", "country", "country_name", "latitude", "longitude",
        "content", "is_spam",
    )


def spam_reflag_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched messages whose carried spam flag disagrees with the current list."""
    dec = _decoded(spark, folder).withColumn("_sender_digits", digits("sender"))
    flagged = add_spam_flag(dec, tables(spark, folder).spam_numbers, "_sender_digits", "expected")
    return flagged.where(F.col("is_spam") != F.col("expected")).select(
        "topic", "partition", "offset", "sender", F.col("is_spam").alias("carried"), "expected"
    )


def enriched_country_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written without country details, filled from the lookup."""
    lk = small_side(
        country_lookup(tables(spark, folder).countries).select(
            F.col("country").alias("_code"),
            F.col("name").alias("_name"),
            F.col("latitude").alias("_lat"),
            F.col("longitude").alias("_lon"),
        )
    )
    dec = _decoded(spark, folder).where(F.col("country_name") == "")
    return dec.join(lk, dec["country"] == lk["_code"]).select(
        "topic", "partition", "offset", "country",
        F.col("_name").alias("country_name"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        F.col("latitude").alias("old_latitude"),
        F.col("longitude").alias("old_longitude"),
    )


def _delay_by_hour(df: DataFrame, start: str, end: str) -> DataFrame:
    delay = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
    return (
        df.withColumn("_delay", delay)
        .groupBy(hour_start(start).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("_delay").alias("avg_delay"),
            F.max("_delay").alias("max_delay"),
            F.count_if(F.col("_delay") > 600).alias("over_10_min"),
        )
    )


def processing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of send time, how long enrichment took (processed - sent)."""
    dec = _decoded(spark, folder).where(
        F.col("sms_timestamp").isNotNull() & F.col("processed_timestamp").isNotNull()
    )
    return _delay_by_hour(dec, "sms_timestamp", "processed_timestamp")


def publish_delay(spark: SparkSession, folder: str, pattern: str = RAW_TOPIC) -> DataFrame:
    """Per hour of send time, how late raw messages reached the topic."""
    parsed = parse_raw_records(_raw(spark, folder, pattern)).withColumn(
        "reason", raw_record_reason()
    )
    good = parsed.where(F.col("reason").isNull()).withColumn(
        "sms_timestamp", parse_send_time("timestamp")
    )
    return _delay_by_hour(good, "sms_timestamp", "publish_time")


def store_country_backfill(spark: SparkSession, folder: str, path: str, topic: str = ENRICHED_TOPIC) -> None:
    """Store the repaired messages apart from the originals, re-encoded.

    Each repaired record is written as (topic, partition, offset, target_topic,
    value): where it came from, the topic to publish it to, and the original message with the lookup's name and coordinates filled in,
    ready to republish; the original records are left untouched.
    """
    fixes = enriched_country_backfill(spark, folder).select(
        "topic", "partition", "offset",
        F.col("country_name").alias("_name"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
    )
    msgs = enriched_topic_decode(spark, folder)
    repaired = msgs.join(fixes, ["topic", "partition", "offset"]).withColumns(
        {"country_name": F.col("_name"), "latitude": F.col("_lat"), "longitude": F.col("_lon")}
    )
    repaired.select(
        "topic", "partition", "offset", F.lit(topic).alias("target_topic"), codec.encode_sms().alias("value")
    ).write.mode("overwrite").parquet(path)


def republished_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic values published more than once, with the first and the last copy.

    Values are equal only byte for byte and within one topic; records without a
    value are left out.  Copies are ordered by publish time, partition and offset.
    """
    rows = _raw(spark, folder).withColumn("source", F.lit("raw_topic")).unionByName(
        _enriched(spark, folder).withColumn("source", F.lit("enriched_topic"))
    )
    at = F.struct("timestamp", "partition", "offset")
    copies = (
        rows.where(F.col("value").isNotNull())
        .groupBy("source", "topic", "value")
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    places = [F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("partition", "offset", "timestamp")]
    return copies.select("source", "topic", *places, "copies")


def dead_letter_replay(spark: SparkSession, folder: str, pattern: str = RAW_TOPIC, target: str = RAW_TOPIC) -> DataFrame:
    """Repair what can be repaired among the raw topic's dead letters, and republish it.

    Returns the republished records as the enrichment reads them, with the partition,
    offset and reason of the dead letters they replace.
    """
    run = work_dir(spark, "dead-letter-replay")
    replay_dead_letters(spark, _raw(spark, folder, pattern), target, f"{run}/published", f"{run}/beyond-repair")
    again = parse_raw_records(spark.read.parquet(f"{run}/published").select("partition", "offset", "value", F.col("reason").alias("was")))
    return again.select(
        "partition", "offset", F.col("was").alias("reason"),
        "sender", "recipient", parse_send_time("timestamp").alias("sms_timestamp"), "country", "content",
    )
