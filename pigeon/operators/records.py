"""Landed records: normalisation, the bad-row rules and deduplication."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pigeon.functions.phone import digits
from pigeon.functions.sendtime import epoch_seconds_or_null, run_time

RECORD_ID = ["source_file", "landed_at", "record_no"]


def bad_reason(
    sender: str = "sender", recipient: str = "recipient", timestamp: str = "timestamp"
) -> Column:
    """Why a record cannot be enriched, or NULL for a good record.

    The first that applies of 'null_sender', 'null_recipient' and
    'bad_timestamp' (not an optional sign then ASCII digits, or a time
    outside years 1 to 9999).
    """
    return (
        F.when(F.col(sender).isNull(), F.lit("null_sender"))
        .when(F.col(recipient).isNull(), F.lit("null_recipient"))
        .when(epoch_seconds_or_null(timestamp).isNull(), F.lit("bad_timestamp"))
    )


def normalise(df: DataFrame) -> DataFrame:
    """Add sender_norm, recipient_norm, sms_timestamp and bad_reason.

    One row in, one row out; the raw columns are kept as read.
    """
    return df.withColumns(
        {
            "sender_norm": digits("sender"),
            "recipient_norm": digits("recipient"),
            "sms_timestamp": F.timestamp_seconds(epoch_seconds_or_null("timestamp")),
            "bad_reason": bad_reason(),
        }
    )


def handle_bad_rows(df: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Apply the bad-row policy to a normalised frame.

    ``fail`` (default) raises on the first bad row, as a job that must not
    silently lose records should; ``drop`` keeps only good rows; ``keep``
    leaves every row with its ``bad_reason`` so a caller can split them.
    """
    if on_bad == "fail":
        check = F.when(
            F.col("bad_reason").isNotNull(),
            F.raise_error(F.concat(F.lit("bad message record: "), F.col("bad_reason"))),
        )
        return df.where(check.isNull())
    if on_bad == "drop":
        return df.where(F.col("bad_reason").isNull())
    if on_bad == "keep":
        return df
    raise ValueError(f"unknown bad-row policy {on_bad!r}")


def first_deliveries(sms_raw: DataFrame) -> DataFrame:
    """One row per (source_file, record_no), from its earliest delivery.

    Removes records listed twice and files landed again later, but keeps
    texts that are genuinely sent more than once.  One shuffle on the record
    key; a key holds only a handful of copies, so no key is hot.
    """
    w = Window.partitionBy("source_file", "record_no").orderBy("landed_at")
    return (
        sms_raw.withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def enrich_columns(processed_at: _dt.datetime | None = None) -> list[Column]:
    """The enriched message columns, in table order."""
    return [
        F.col("sender"),
        F.col("recipient"),
        F.col("sender_norm"),
        F.col("recipient_norm"),
        F.col("sms_timestamp"),
        run_time(processed_at).alias("processed_timestamp"),
        F.col("country"),
        F.col("country_name"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("content"),
        F.col("is_spam"),
    ]
