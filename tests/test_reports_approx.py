"""Approximate and sampled reports stay within their stated error."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pigeon.functions.text import code_points, words
from pigeon.operators.topics import good_enriched_records
from pigeon.plans import messages, sketches
from pigeon.plans._shared import messages as unique_messages


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_distinct_senders_per_bucket(spark, folder):
    exact = {(r.bucket, r.is_spam): r.senders for r in messages.messages_per_bucket(spark, folder).collect()}
    got = {(r.bucket, r.is_spam): r.senders_estimate
           for r in sketches.approx_distinct_senders_per_bucket(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert round(got[k]) == n
        assert abs(got[k] - n) <= 0.05 * n


def test_distinct_words_per_country(spark, folder):
    m = unique_messages(spark, folder, with_spam=False)
    exact = {r.country: r.n for r in m.select("country", F.explode(words("content")).alias("w"))
             .groupBy("country").agg(F.count_distinct("w").alias("n")).collect()}
    got = {r.country: r.words_estimate for r in sketches.approx_distinct_words_per_country(spark, folder).collect()}
    assert set(got) == {r.country for r in m.select("country").distinct().collect()}
    for c, est in got.items():
        n = exact.get(c, 0)
        assert abs(est - n) <= 0.05 * n


def test_top_words_bounds(spark, folder):
    stored = spark.read.parquet(f"{folder}/enriched_topic.parquet").where(F.col("topic") == "sms-enriched")
    occ = good_enriched_records(stored).select("is_spam", F.explode(words("content")).alias("w")).collect()
    truth = defaultdict(Counter)
    for r in occ:
        truth[r.is_spam][r.w] += 1
    got = sketches.approx_top_words(spark, folder).collect()
    for spam, counts in truth.items():
        n = sum(counts.values())
        mine = {r.word: r.estimate for r in got if r.spam == spam}
        assert len(mine) <= 20
        for w, est in mine.items():
            assert abs(est - counts[w]) <= 0.001 * n
        t20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
        for w, c in counts.items():
            if c > t20 + 0.002 * n:
                assert w in mine


def test_length_quantiles(spark, folder):
    m = unique_messages(spark, folder).where(F.col("content").isNotNull())
    lengths = defaultdict(list)
    for r in m.select("is_spam", code_points("content").alias("n")).collect():
        lengths[r.is_spam].append(r.n)
    for r in messages.content_length_quantiles(spark, folder).collect():
        xs = lengths[r.is_spam]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x < v for x in xs) / len(xs) <= q + 0.01
            assert sum(x <= v for x in xs) / len(xs) >= q - 0.01


def test_sample_is_reproducible_and_proportional(spark, folder):
    a = messages.stratified_message_sample(spark, folder, seed=7)
    b = messages.stratified_message_sample(spark, folder, seed=7)
    ka = sorted((r.source_file, r.record_no) for r in a.collect())
    assert ka == sorted((r.source_file, r.record_no) for r in b.collect())
    assert len(ka) == len(set(ka))
    per = Counter(r.country for r in a.collect())
    total = Counter(r.country for r in unique_messages(spark, folder, with_spam=False).collect())
    for c, n in total.items():
        assert abs(per.get(c, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 2
