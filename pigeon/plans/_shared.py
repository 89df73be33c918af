"""Helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.operators.messages import good_records, unique_messages
from pigeon.sources.tables import Tables


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def messages(spark: SparkSession, folder: str, with_spam: bool = True) -> DataFrame:
    """Deduplicated valid messages (first delivery of each landed record)."""
    t = Tables(spark, folder)
    return unique_messages(t.sms_raw, t.spam_numbers if with_spam else None)


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid landed row, repeats included."""
    return good_records(Tables(spark, folder).sms_raw)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row.

    ``one_row`` is an aggregate without grouping keys, so it has exactly one
    row; broadcasting it is safe at any data size and costs no shuffle.
    """
    return df.crossJoin(F.broadcast(one_row))
