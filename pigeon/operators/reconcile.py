"""Comparing two sides that should hold the same rows equally often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_differences(left: DataFrame, right: DataFrame, columns: list[str], left_name: str, right_name: str) -> DataFrame:
    """Rows whose number of occurrences differs between the sides, with both numbers.

    Rows are equal if all ``columns`` are, NULL being equal to NULL.  Both sides are
    counted in one aggregation, partly before its shuffle, so a row that occurs very
    often on one side overloads no task.
    """
    both = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = both.groupBy(*columns).agg(F.sum("_l").alias(left_name), F.sum("_r").alias(right_name))
    return counts.where(F.col(left_name) != F.col(right_name))


MESSAGE = ["sender", "recipient", "sms_timestamp", "country", "content"]


def reconcile_enrichment(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Messages that the enriched topic lacks, or holds too often, beside the raw topic."""
    return count_differences(raw, enriched, MESSAGE, "raw_messages", "enriched_messages")
