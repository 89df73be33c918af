"""The batch enrichment job and its rules, on small tables built here."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pigeon.plans import enrichment, messages, words
from tests.conftest import write_tables

RAW_DDL = "content string, country string, recipient string, sender string, timestamp string"
LANDED_DDL = RAW_DDL + ", source_file string, record_no int, landed_at timestamp"
COUNTRIES_DDL = "country string, latitude double, longitude double, name string"
SPAM_DDL = "spamPhoneNo string"

T0 = dt.datetime(2026, 5, 14, 12, 0, 0)

# Made-up lookups: a repeated row, a code without coordinates, two rows of
# one code with different names.
COUNTRIES = [
    ("NA", -22.5, 17.0, "Namibia"),
    ("NA", -22.5, 17.0, "Namibia"),
    ("UM", None, None, "Minor Islands"),
    ("XX", 1.0, 2.0, "Zeta"),
    ("XX", 3.0, 4.0, "Alpha"),
]
# Made-up spam list: one number listed twice and in two spellings, an empty entry.
SPAM = [("9111",), ("9111",), ("91-11",), (" 9222 ",), ("",)]


def landed(rows):
    return [r + ("f1.csv", i + 1, T0) for i, r in enumerate(rows)]


def write_landed_csv(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_batch_csv_job(spark, scratch):
    # Made-up landed file: quotes escaped with a backslash, a padded text,
    # columns in their own order, and one bad timestamp.
    write_landed_csv(
        f"{scratch}/in",
        [
            "timestamp,sender,recipient,content,country",
            '15,9111,80-1,"say \\"hi\\", ok",NA',
            '300,93,801,"  padded  ",UM',
            "1.5,93,801,bad,NA",
        ],
    )
    with open(f"{scratch}/countries.csv", "w") as f:
        f.write("country,latitude,longitude,name\nNA,-22.5,17.0,Namibia\nUM,,,Minor Islands\n")
    with open(f"{scratch}/spam.csv", "w") as f:
        f.write("spamPhoneNo\n91-11\n")
    args = (spark, f"{scratch}/in", f"{scratch}/countries.csv", f"{scratch}/spam.csv", f"{scratch}/out")
    with pytest.raises(Exception):
        enrichment.run_batch_job(*args)
    enrichment.run_batch_job(*args, quarantine_dir=f"{scratch}/bad", max_files=1)
    assert len(glob.glob(f"{scratch}/out/part-*.csv")) == 1
    back = spark.read.options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
                              ignoreTrailingWhiteSpace="false", multiLine="true").csv(f"{scratch}/out")
    rows = {r.content: r for r in back.collect()}
    assert set(rows) == {'say "hi", ok', "  padded  "}
    assert rows['say "hi", ok'].is_spam == "true"
    assert rows["  padded  "].country_name == "Minor Islands" and rows["  padded  "].latitude is None
    bad = spark.read.options(header="true", escape='"').csv(f"{scratch}/bad").collect()
    assert [(r.content, r.bad_reason) for r in bad] == [("bad", "bad_timestamp")]
    # A second run replaces the output.
    enrichment.run_batch_job(*args, quarantine_dir=f"{scratch}/bad")
    assert spark.read.options(header="true", escape='"').csv(f"{scratch}/out").count() == 2


def test_word_count_laws(spark, scratch):
    rows = landed(
        [
            ("Don't STOP, don't!", "NA", "801", "91 11", "10"),
            ("don't stop", "NA", "801", "555", "20"),
            (None, "NA", "801", "555", "30"),
            ("late", "NA", "801", "555", "2000"),
            ("bad", "NA", None, "555", "40"),
        ]
    )
    folder = write_tables(spark, scratch, {
        "sms_raw": (rows, LANDED_DDL),
        "spam_numbers": (SPAM, SPAM_DDL),
        "countries": (COUNTRIES, COUNTRIES_DDL),
    })
    wc = {(r.word, r.spam, int(r.sms_timestamp.timestamp())): r.frequency
          for r in words.batch_word_count(spark, folder).collect()}
    assert wc == {("don't", True, 0): 2, ("stop", True, 0): 1, ("don't", False, 0): 1,
                  ("stop", False, 0): 1, ("late", False, 1800): 1}
    per_bucket = {(int(r.bucket.timestamp()), r.is_spam): (r.messages, r.senders)
                  for r in messages.messages_per_bucket(spark, folder).collect()}
    assert per_bucket == {(0, True): (1, 1), (0, False): (2, 1), (1800, False): (1, 1)}


def test_first_delivery_wins(spark, scratch):
    later = T0 + dt.timedelta(hours=3)
    rows = [
        ("a", "NA", "801", "555", "10", "f.csv", 1, T0),
        ("a", "NA", "801", "555", "10", "f.csv", 1, T0),
        ("a", "NA", "801", "555", "10", "f.csv", 1, later),
        ("a", "NA", "801", "555", "10", "g.csv", 1, T0),
    ]
    folder = write_tables(spark, scratch, {
        "sms_raw": (rows, LANDED_DDL),
        "spam_numbers": (SPAM, SPAM_DDL),
    })
    from pigeon.plans import landed as landed_plans

    dedup = landed_plans.message_dedup(spark, folder).collect()
    assert sorted((r.source_file, r.landed_at) for r in dedup) == [("f.csv", T0), ("g.csv", T0)]
    dup = landed_plans.duplicate_deliveries(spark, folder).collect()
    assert [(r.source_file, r.deliveries, r.listed_rows, r.records) for r in dup] == [("f.csv", 2, 3, 2)]


def test_enrichment_plan_never_shuffles_messages(spark, small_dir):
    plan = enrichment.batch_sms_enrichment(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = words.batch_word_count(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<content:string,recipient:string,sender:string,timestamp:string>" in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_lookup_readers(spark, scratch):
    from pigeon.sources.files import read_countries_csv, read_spam_numbers_csv

    with open(f"{scratch}/c.csv", "w", encoding="utf-8") as f:
        f.write('country,latitude,longitude,name\nNA,-22.5,17.0,Namibia\nUM,,,"Islands, Minor"\nAX,1,2,Åland\n')
    rows = {r.country: r for r in read_countries_csv(spark, f"{scratch}/c.csv").collect()}
    assert rows["NA"].name == "Namibia" and rows["UM"].latitude is None
    assert rows["UM"].name == "Islands, Minor" and rows["AX"].name == "Åland"
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write("code,lat,lon,name\nNA,1,2,x\n")
    with pytest.raises(Exception):
        read_countries_csv(spark, f"{scratch}/bad.csv").collect()
    with open(f"{scratch}/s.csv", "w") as f:
        f.write("spamPhoneNo\n0123\n 96-1 \n")
    assert [r.spamPhoneNo for r in read_spam_numbers_csv(spark, f"{scratch}/s.csv").collect()] == ["0123", " 96-1 "]


def test_quarantine_and_backfill_are_stored_apart(spark, small_dir, scratch):
    from pigeon.payloads import codec
    from pigeon.plans import landed, topics

    landed.load_with_quarantine(spark, small_dir, f"{scratch}/messages", f"{scratch}/quarantine")
    m = spark.read.parquet(f"{scratch}/messages").count()
    q = spark.read.parquet(f"{scratch}/quarantine")
    raw = spark.read.parquet(f"{small_dir}/sms_raw.parquet").count()
    assert m + q.agg({"copies": "sum"}).first()[0] == raw
    topics.store_country_backfill(spark, small_dir, f"{scratch}/backfill")
    back = spark.read.parquet(f"{scratch}/backfill").withColumn("_m", codec.decode_sms("value"))
    fixed = topics.enriched_country_backfill(spark, small_dir)
    assert back.count() == fixed.count()
    assert back.where("_m.country_name = ''").count() == 0


def test_lookups_broadcast_only_within_their_bound(spark):
    from pigeon.operators.lookups import add_spam_flag

    msgs = spark.createDataFrame([("1", "a"), ("2", "b")], "sender_norm string, x string")
    spam = spark.createDataFrame([("1",), ("3",)], "spamPhoneNo string")
    small = add_spam_flag(msgs, spam)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = add_spam_flag(msgs, spam, max_rows=1)
        plan = big._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert sorted((r.sender_norm, r.is_spam) for r in big.collect()) == [("1", True), ("2", False)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_scans_are_spread_over_the_cores(spark, small_dir):
    from pigeon.sources.tables import Tables, spread

    df = Tables(spark, small_dir).sms_raw
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(64)
    assert spread(wide, 4) is wide
