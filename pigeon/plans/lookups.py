"""Lookup loads: the spam list and the country table, cleaned for joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pigeon.operators.lookups import country_lookup, spam_list
from pigeon.plans._shared import tables


def spam_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty normalised spam numbers with their raw spellings."""
    return spam_list(tables(spark, folder).spam_numbers)


def country_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """One row per country code, ready to broadcast."""
    return country_lookup(tables(spark, folder).countries)
