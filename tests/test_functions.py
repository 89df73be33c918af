"""Column functions: phone digits, send times, buckets and words."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pigeon.functions import (
    bucket_start,
    digits,
    epoch_seconds_or_null,
    phone_issue,
    text_form,
    words,
)


def one_col(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_digits_keep_every_script_of_decimal_digits(spark):
    values = ["12-34", "+65 (9) 1", "abc", "١٢3", "\U0001D7D91", "８００", None]
    assert one_col(spark, values, digits) == ["1234", "6591", "", "١٢3", "1", "８００", None]


def test_digits_is_idempotent(spark):
    values = ["+1 (800) 555-0199", "tel:80-123", "٣٤٥-6"]
    once = one_col(spark, values, digits)
    assert one_col(spark, once, digits) == once


def test_phone_issues(spark):
    values = [None, "abc", "٣٤٥", "80-123", "tel:123", "+1 (800) 555"]
    assert one_col(spark, values, phone_issue) == [
        "null", "no_digits", "non_ascii_digits", "ok", "other_characters", "ok",
    ]


def test_strict_epoch_seconds(spark):
    good = ["15", "+15", "-1", "0015", "253402300799", "-62135596800"]
    bad = ["1.5", "1e3", "x", " 15", "15 ", "9223372036854775807", "", "١٢", "253402300800", None, "15\n"]
    assert one_col(spark, good, epoch_seconds_or_null) == [15, 15, -1, 15, 253402300799, -62135596800]
    assert one_col(spark, bad, epoch_seconds_or_null) == [None] * len(bad)


def test_buckets_round_down_to_epoch_multiples(spark):
    secs = [-1, 0, 299, 300, 1516364155]
    df = spark.createDataFrame([(s,) for s in secs], "s long").select(
        F.unix_seconds(bucket_start(F.timestamp_seconds("s"))).alias("b")
    )
    assert [r.b for r in df.collect()] == [-300, 0, 0, 300, 1516364100]


def test_words_lower_case_and_keep_apostrophes(spark):
    values = ["Don't STOP, don't!", "Été 150p", ":)", "Wait &lt;#&gt; min", None, "ΟΔΟΣ", "'quoted' it''s"]
    assert one_col(spark, values, words) == [
        ["don't", "stop", "don't"],
        ["été", "150p"],
        [],
        ["wait", "lt", "gt", "min"],
        [],
        ["οδος"],
        ["quoted", "it", "s"],
    ]


def test_text_form_collapses_white_space(spark):
    values = ["  Hello\t\tWORLD \n", "a  b", "   ", None]
    assert one_col(spark, values, text_form) == ["hello world", "a b", "", None]


def test_run_time_is_whole_seconds_and_shared(spark):
    from pigeon.functions import run_time

    df = spark.range(100).repartition(4).select(run_time().alias("t"))
    times = {r.t for r in df.collect()}
    assert len(times) == 1
    assert next(iter(times)).microsecond == 0
    fixed = spark.range(1).select(run_time(dt.datetime(2026, 5, 14, 1, 2, 3)).alias("t")).first().t
    assert fixed == dt.datetime(2026, 5, 14, 1, 2, 3)
