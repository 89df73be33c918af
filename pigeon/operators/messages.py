"""The deduplicated, valid, spam-flagged messages most reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pigeon.functions.sendtime import bucket_start
from pigeon.operators.lookups import add_spam_flag
from pigeon.operators.records import first_deliveries, handle_bad_rows, normalise


def good_records(sms_raw: DataFrame) -> DataFrame:
    """Every valid landed row, repeats included, normalised."""
    return handle_bad_rows(normalise(sms_raw), "drop")


def unique_messages(sms_raw: DataFrame, spam_numbers: DataFrame | None = None) -> DataFrame:
    """One row per landed record (first delivery), valid rows only.

    Adds sender_norm, recipient_norm, sms_timestamp and the five-minute
    ``bucket``; with a spam list also ``is_spam``.
    """
    df = good_records(first_deliveries(sms_raw)).withColumn(
        "bucket", bucket_start("sms_timestamp")
    )
    if spam_numbers is not None:
        df = add_spam_flag(df, spam_numbers)
    return df
