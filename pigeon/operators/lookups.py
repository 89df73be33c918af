"""The two lookups: country details and the spam number list.

Both are small and fixed in size, so joins against them are broadcast.  The
broadcast is guarded: the rows are counted first and a lookup over the limit
is joined with a shuffle instead, so a lookup that grows can never exhaust
executor memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeon.functions.phone import digits

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    Counting a lookup costs one small job; it proves the bound instead of
    trusting a size estimate.  Beyond the bound the planner picks a shuffle
    join, and AQE can still switch to broadcast from run-time sizes.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df


def country_lookup(countries: DataFrame) -> DataFrame:
    """One row per country code, ready to join.

    Codes compare exactly (case and spaces count; ``NA`` is a code).  Exact
    repeats count once; among differing rows of a code the smallest name
    wins, then a row with coordinates, then the smallest coordinates.
    ``lookup_rows`` counts the rows
    given for the code.
    """
    best = F.min(
        F.struct(
            "name",
            F.col("latitude").isNull().alias("_no_lat"),
            "latitude",
            F.col("longitude").isNull().alias("_no_lon"),
            "longitude",
        )
    )
    return (
        countries.groupBy("country")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("lookup_rows"))
        .select(
            "country",
            F.col("_best.latitude").alias("latitude"),
            F.col("_best.longitude").alias("longitude"),
            F.col("_best.name").alias("name"),
            "lookup_rows",
        )
    )


def spam_list(spam_numbers: DataFrame) -> DataFrame:
    """The spam list as distinct, non-empty normalised numbers.

    ``spelling_count`` counts the distinct raw spellings behind a number,
    ``entry_count`` the list rows.  The spam flag of a message depends only
    on ``spam_norm``.
    """
    return (
        spam_numbers.select("spamPhoneNo", digits("spamPhoneNo").alias("spam_norm"))
        .where(F.length("spam_norm") > 0)
        .groupBy("spam_norm")
        .agg(
            F.count_distinct("spamPhoneNo").alias("spelling_count"),
            F.count(F.lit(1)).alias("entry_count"),
        )
    )


def add_country_details(
    messages: DataFrame, countries: DataFrame, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Add country_name, latitude and longitude by exact country code.

    A left join: messages without a match keep their row with NULLs.  The
    lookup is reduced to one row per code first, so no message is repeated.
    """
    lk = country_lookup(countries).select(
        F.col("country").alias("_lk_country"),
        F.col("name").alias("country_name"),
        "latitude",
        "longitude",
    )
    lk = small_side(lk, max_rows)
    return messages.join(lk, messages["country"] == lk["_lk_country"], "left").drop(
        "_lk_country"
    )


def add_spam_flag(
    messages: DataFrame,
    spam_numbers: DataFrame,
    sender_norm: str = "sender_norm",
    out: str = "is_spam",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Flag messages whose sender digits are on the spam list; never NULL."""
    listed = spam_list(spam_numbers).select(F.col("spam_norm").alias("_spam_norm"))
    listed = small_side(listed, max_rows)
    return (
        messages.join(listed, messages[sender_norm] == listed["_spam_norm"], "left")
        .withColumn(out, F.col("_spam_norm").isNotNull())
        .drop("_spam_norm")
    )


def add_listing_at(
    messages: DataFrame, listings: DataFrame, time: str = "sms_timestamp", sender_norm: str = "sender_norm",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``listed_at`` and ``is_spam`` as the spam list stood at each message's time.

    ``listed_at`` is the sender's latest listing up to that time, NULL without one.
    Each number's listing times travel as one array, so repeated listings never
    repeat a message and the join stays one on equal keys.
    """
    times = (
        listings.select(digits("spamPhoneNo").alias("_listed"), "listed_at")
        .where(F.length("_listed") > 0)
        .groupBy("_listed")
        .agg(F.collect_set("listed_at").alias("_times"))
    )
    latest = F.array_max(F.filter("_times", lambda t: t <= F.col(time)))
    return (
        messages.join(small_side(times, max_rows), F.col(sender_norm) == F.col("_listed"), "left")
        .withColumn("listed_at", latest)
        .withColumn("is_spam", F.col("listed_at").isNotNull())
        .drop("_listed", "_times")
    )


def newly_listed(listings: DataFrame, since: dt.datetime) -> DataFrame:
    """Numbers (column ``new_norm``) whose first listing is later than ``since``."""
    first = listings.groupBy(digits("spamPhoneNo").alias("new_norm")).agg(F.min("listed_at").alias("_first"))
    return first.where((F.length("new_norm") > 0) & (F.col("_first") > F.lit(since))).select("new_norm")
