"""Jobs that repair what is stored: replayed dead letters, corrected counts, reconciled sides."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pigeon.operators.lookups import add_listing_at, add_spam_flag
from pigeon.operators.reconcile import count_differences
from pigeon.operators.records import handle_bad_rows, normalise
from pigeon.operators.replay import repair_dead_letters, replay_dead_letters
from pigeon.operators.topics import parse_raw_records, raw_record_reason
from pigeon.operators.travel import great_circle_km, with_previous
from pigeon.operators.wordcount import count_words
from pigeon.payloads import codec
from pigeon.plans import words
from pigeon.schemas import WORD_COUNT_CSV
from pigeon.streaming.erasure import erase_numbers, erased_word_counts
from pigeon.streaming.readers import read_word_counts, store_relisting
from tests.conftest import rows_of

GOOD = "content,country,recipient,sender,timestamp"
# Made-up envelopes: header, CSV text, and whether they can be repaired.
LETTERS = [
    (GOOD, "hi,NA,80,91,15", None),
    (GOOD.replace("sender", " SENDER\u00a0"), '"a, b",NA,80,91,15', ("a, b", "91", 15)),
    ("Content,country,content ,recipient,sender,timestamp", "x,NA,y,80,91,15", ("x", "91", 15)),
    ("Sender,sender,content,country,recipient,timestamp", "1,2,c,NA,80,bad", False),
    (GOOD, "hi,NA,80,91,\u00a0 15.000\u2003", ("hi", "91", 15)),
    (GOOD, "hi,NA,80,91,1.5e1", False),
    (GOOD, "hi,NA,80,91,15.", False),
    (GOOD, "hi,NA,80,91,15.01", False),
    (GOOD, "hi,NA,80", False),
    ("content,country,recipient,sender", "hi,NA,80,91", False),
    (GOOD.upper(), "hi,NA,80,91,-15.0", ("hi", "91", -15)),
]


def envelopes(spark):
    rows = [(i, header, text) for i, (header, text, _) in enumerate(LETTERS)]
    packed = spark.createDataFrame(rows, "offset long, header string, text string").select(
        F.lit("sms-raw").alias("topic"), F.lit(0).alias("partition"), "offset",
        codec.encode_envelope(F.col("header"), F.col("text")).alias("value"),
    )
    broken = spark.createDataFrame([("sms-raw", 0, 90, None), ("sms-raw", 0, 91, bytearray(b"\xff\xff"))], packed.schema)
    return packed.unionByName(broken)


def test_dead_letters_are_repaired_as_far_as_allowed(spark):
    found = repair_dead_letters(envelopes(spark)).where("repaired is not null").select("offset", F.col("repaired").alias("value"))
    read = parse_raw_records(found).withColumn("why", raw_record_reason()).collect()
    got = {r["offset"]: (r["content"], r["sender"], int(r["timestamp"])) for r in read}
    assert got == {i: want for i, (_, _, want) in enumerate(LETTERS) if want}
    assert all(r["why"] is None and r["header"] == GOOD for r in read)


def test_a_second_replay_publishes_nothing_again(spark, scratch):
    records = envelopes(spark)
    folders = (f"{scratch}/published", f"{scratch}/beyond")
    replay_dead_letters(spark, records.where("offset < 5"), "sms-raw", *folders)
    for _ in range(2):
        replay_dead_letters(spark, records, "sms-raw", *folders)
    offsets = [sorted(r[0] for r in spark.read.parquet(f).select("offset").collect()) for f in folders]
    repaired = [i for i, (_, _, want) in enumerate(LETTERS) if want]
    assert offsets == [repaired, [i for i, (_, _, want) in enumerate(LETTERS) if want is False] + [90, 91]]


def test_a_replay_reads_every_record_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    records = envelopes(spark)
    replay_dead_letters(spark, records.mapInArrow(count, records.schema), "sms-raw", f"{scratch}/published", f"{scratch}/beyond")
    assert seen.value == len(LETTERS) + 2


def test_corrected_counts_equal_a_full_recount(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/sms_raw.parquet")
    listings = spark.read.parquet(f"{small_dir}/spam_listings.parquet")
    good = handle_bad_rows(normalise(raw), "drop")
    counts = lambda listed: count_words(add_spam_flag(good, listed))
    stored = f"{scratch}/counts"
    counts(listings.where(F.col("listed_at") <= F.lit(words.RELISTED_SINCE))).write.options(**WORD_COUNT_CSV).csv(f"{stored}/batch_id=0")
    before, want = rows_of(read_word_counts(spark, stored)), rows_of(counts(listings))
    assert before != want
    for _ in range(2):
        store_relisting(words.word_count_relisting(spark, small_dir), stored, words.RELISTED_SINCE)
        assert rows_of(read_word_counts(spark, stored)) == want


def test_erased_messages_leave_store_and_counts_once(spark, odd_dir, scratch):
    raw, spam = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("sms_raw", "spam_numbers"))
    counted = lambda records: count_words(add_spam_flag(handle_bad_rows(normalise(records), "drop"), spam))
    counts = f"{scratch}/counts"
    counted(raw).write.options(**WORD_COUNT_CSV).csv(f"{counts}/batch_id=0")
    before = {r[:3]: r[3] for r in rows_of(read_word_counts(spark, counts))}
    numbers = normalise(raw).where("sender_norm like '%7'").select(F.col("sender_norm").alias("number"))
    numbers = spark.createDataFrame(numbers.distinct().collect() + [("",), (None,)], numbers.schema)
    asked = {r[0] for r in numbers.collect()} - {"", None}
    folders = [f"{odd_dir}/sms_raw.parquet", f"{scratch}/kept", f"{scratch}/kept-again"]
    for stored, kept in zip(folders, folders[1:]):
        erase_numbers(spark, stored, kept, counts, numbers, spam, "7")
        left = spark.read.parquet(kept)
        want = [r for r in normalise(raw).collect() if not {r["sender_norm"], r["recipient_norm"]} & asked]
        assert left.count() == len(want) < raw.count() and left.columns == raw.columns
        assert rows_of(read_word_counts(spark, counts)) == rows_of(counted(left))
    after = {r[:3]: r[3] for r in rows_of(read_word_counts(spark, counts))}
    changed = {(*k, n - after.get(k, 0), after.get(k, 0)) for k, n in before.items() if n != after.get(k, 0)}
    assert set(rows_of(erased_word_counts(spark, counts, "7"))) == changed != set()


def test_sides_are_compared_by_occurrences(spark):
    side = lambda rows: spark.createDataFrame(rows, "a string, b int")
    left = side([("x", 1)] * 3 + [("y", None)] * 2 + [("z", 1)])
    right = side([("x", 1)] + [("y", None)] * 2 + [(None, None)])
    got = rows_of(count_differences(left, right, ["a", "b"], "l", "r"))
    assert sorted(got, key=str) == sorted([("x", 1, 3, 1), ("z", 1, 1, 0), (None, None, 0, 1)], key=str)


def test_listings_apply_from_their_moment_on(spark):
    at = lambda s: dt.datetime(2026, 5, 14, 12, 0, s)
    sent = spark.createDataFrame([("65", at(5)), ("65", at(9)), ("65", at(10)), ("7", at(9)), ("", at(9)), (None, at(9))], "sender_norm string, sms_timestamp timestamp")
    listed = spark.createDataFrame([("6-5", at(9)), ("+65", at(9)), ("65", at(10)), ("-", at(1)), (None, at(1))], "spamPhoneNo string, listed_at timestamp")
    for bound in (0, 100):
        got = rows_of(add_listing_at(sent, listed, max_rows=bound).where("is_spam").select(F.second("sms_timestamp"), F.second("listed_at")))
        assert got == [(10, 10), (9, 9)]


def test_previous_rows_with_a_busy_key(spark):
    rng = random.Random(2)
    rows = sorted({("hot" if rng.random() < 0.8 else rng.choice("ab"), rng.randrange(20_000), rng.choice("xy")) for _ in range(1500)})
    df = spark.createDataFrame(rows, "k string, s long, c string").withColumn("t", F.timestamp_seconds("s"))
    got = with_previous(df, "k", "t", ["t", "c"]).select("k", "s", "c", F.unix_seconds("previous.t"), "previous.c").collect()
    want = [(*row, *(before[1:] if before and before[0] == row[0] else (None, None))) for before, row in zip([None, *rows], rows)]
    assert sorted(map(tuple, got)) == want


def test_great_circles(spark):
    ends = [(0, 0, 0, 180, 20015.0868), (90, 0, -90, 17, 20015.0868), (1.35, 103.8, 1.35, 103.8, 0), (0, 0, 0, 1, 111.1949)]
    for *points, want in ends:
        got = spark.range(1).select(great_circle_km(*map(F.lit, map(float, points)))).first()[0]
        assert abs(got - want) < 1e-3
