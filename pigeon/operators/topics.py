"""Topic records: unpack, parse, validate and decode.

These work on any DataFrame with the topic columns (key, value, topic,
partition, offset, timestamp, timestampType), batch or streaming.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeon.functions.sendtime import epoch_seconds_or_null
from pigeon.operators.enrich import enrich_messages
from pigeon.payloads import codec
from pigeon.payloads.envelope import parse_records

TOPIC_KEY = ["topic", "partition", "offset"]


def parse_raw_records(records: DataFrame) -> DataFrame:
    """Unpack raw envelopes and parse their CSV records.

    Keeps every record with the five raw fields and ``error`` (NULL, or
    'undecodable', 'missing_column', 'short_record').  The topic columns
    stay alongside; the record's publish time is renamed ``publish_time``
    so that ``timestamp`` is the message's send-time text.
    """
    topic_cols = [
        F.col(c).alias("publish_time") if c == "timestamp" else F.col(c)
        for c in records.columns
    ]
    env = records.select(*topic_cols, codec.decode_envelope("value").alias("_env")).select(
        *[c if c != "timestamp" else "publish_time" for c in records.columns],
        F.col("_env.schema").alias("header"),
        F.col("_env.content").alias("_text"),
        F.col("_env.decoded").alias("_decoded"),
    )
    parsed = parse_records(env, "header", "_text", "_decoded")
    return parsed.drop("_text", "_decoded")


def raw_record_reason():
    """First reason a parsed raw record cannot become a message, else NULL."""
    return F.coalesce(
        F.col("error"),
        F.when(epoch_seconds_or_null("timestamp").isNull(), F.lit("bad_timestamp")),
    )


def enrich_raw_records(
    records: DataFrame,
    countries: DataFrame,
    spam_numbers: DataFrame,
    keep: list[str] | None = None,
    processed_at: _dt.datetime | None = None,
) -> DataFrame:
    """Good raw-topic records, enriched exactly as the batch job does."""
    parsed = parse_raw_records(records).withColumn("reason", raw_record_reason())
    good = parsed.where(F.col("reason").isNull())
    return enrich_messages(
        good, countries, spam_numbers, on_bad="drop", processed_at=processed_at, keep=keep
    )


def raw_dead_letters(records: DataFrame) -> DataFrame:
    """Raw-topic records that cannot become messages, with the reason."""
    parsed = parse_raw_records(records).withColumn("reason", raw_record_reason())
    return parsed.where(F.col("reason").isNotNull())


def decode_enriched_records(records: DataFrame) -> DataFrame:
    """Decode enriched messages; every record stays, with ``bad_reason``.

    bad_reason: 'null_value', 'undecodable', 'no_sms_timestamp',
    'bad_sms_timestamp' (beyond any year a timestamp can show) or NULL.
    Unknown fields are ignored; absent fields take proto3 defaults.
    """
    dec = records.withColumn("_m", codec.decode_sms("value"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_m.decoded"), F.lit("undecodable"))
        .when(F.col("_m.sms_seconds").isNull(), F.lit("no_sms_timestamp"))
        .when(~codec.in_time_range(F.col("_m.sms_seconds")), F.lit("bad_sms_timestamp"))
    )
    return dec.select(
        *records.columns,
        *codec.sms_columns("_m"),
        F.col("_m.decoded").alias("decoded"),
        reason.alias("bad_reason"),
    )


def good_enriched_records(records: DataFrame) -> DataFrame:
    """Enriched messages that the word count accepts (decoded, with send time)."""
    return decode_enriched_records(records).where(F.col("bad_reason").isNull())
