"""Word counts per word, spam flag and five-minute bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeon.functions.sendtime import bucket_start
from pigeon.functions.text import WORD, words


def word_occurrences(
    messages: DataFrame,
    content: str = "content",
    keep: tuple[str, ...] = ("is_spam", "sms_timestamp"),
    pattern: str = WORD,
) -> DataFrame:
    """One row per word occurrence, with the columns in ``keep``."""
    return messages.select(
        *keep, F.explode(words(content, pattern)).alias("word")
    )


def count_words(
    messages: DataFrame,
    spam: str = "is_spam",
    time: str = "sms_timestamp",
    content: str = "content",
    pattern: str = WORD,
) -> DataFrame:
    """Count word occurrences per (word, spam, five-minute bucket).

    Occurrences, not messages, are counted.  The aggregation is partial on
    the map side, so common words are summed before the shuffle and cannot
    skew it.
    """
    occ = messages.select(
        F.col(spam).alias("spam"),
        bucket_start(time).alias("sms_timestamp"),
        F.explode(words(content, pattern)).alias("word"),
    )
    return (
        occ.groupBy("word", "spam", "sms_timestamp")
        .agg(F.count(F.lit(1)).cast("int").alias("frequency"))
        .select("word", "spam", "sms_timestamp", "frequency")
    )


def sum_partial_counts(partials: DataFrame) -> DataFrame:
    """Sum partial word-count rows (as a stream writes them) per key."""
    return (
        partials.groupBy("word", "spam", "sms_timestamp")
        .agg(F.sum("frequency").cast("int").alias("frequency"))
    )
