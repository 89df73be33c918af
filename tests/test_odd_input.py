"""Input that once gave wrong rows in silence: bounds, headers, dates."""

import datetime as dt
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pigeon.operators.graph import connected_components, pagerank
from pigeon.operators.topics import decode_enriched_records
from pigeon.plans import network, streams, topics
from pigeon.sources.files import read_landed_csv
from tests.conftest import write_tables

TOPIC = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def sms(seconds, content="hello"):
    """Bytes of a made-up enriched message: field 5 holds the send time, field 11 the text."""

    def varint(n):
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    stamp = b"\x08" + varint(seconds)
    return b"\x2a" + varint(len(stamp)) + stamp + b"\x5a" + varint(len(content)) + content.encode()


def test_unfinished_graph_rounds_raise(spark):
    chain = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}", 1.0) for i in range(40)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        connected_components(spark, chain, max_rounds=1)
    with pytest.raises(RuntimeError):
        pagerank(spark, chain, max_rounds=2)


def test_files_with_another_header_fail(spark, scratch):
    Path(scratch, "a.csv").write_text("content,country,recipient,sender,timestamp\nhi,US,1,2,3\n")
    assert read_landed_csv(spark, scratch).first()["sender"] == "2"
    Path(scratch, "b.csv").write_text("sender,timestamp,content,country,recipient\n912,3,bye,FR,5\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_landed_csv(spark, scratch).collect()


def test_send_times_beyond_any_year_are_set_aside(spark):
    at = dt.datetime(2026, 5, 14, 12)
    rows = [(None, sms(s), "sms-enriched", 0, i, at, 0) for i, s in enumerate([2**60, 1_778_760_000])]
    found = decode_enriched_records(spark.createDataFrame(rows, TOPIC)).orderBy("offset").collect()
    assert [r["bad_reason"] for r in found] == ["bad_sms_timestamp", None]
    assert found[0]["sms_timestamp"] is None


def test_numbers_whose_partner_has_no_digits_are_vertices(spark, scratch):
    raw = "content string, country string, recipient string, sender string, timestamp string, source_file string, record_no int, landed_at timestamp"
    at = dt.datetime(2026, 5, 14)
    pairs = [("11", "22"), ("33", "abc"), ("xyz", "44")]
    rows = [("t", "US", r, s, "1778760000", "f", i, at) for i, (s, r) in enumerate(pairs)]
    write_tables(spark, scratch, {"sms_raw": (rows, raw)})
    assert {r["number_norm"] for r in network.contact_graph_components(spark, scratch).collect()} == {"11", "22", "33", "44"}
    ranks = {r["number_norm"]: r["score"] for r in network.phone_rank(spark, scratch).collect()}
    assert set(ranks) == {"11", "22", "33", "44"} and abs(sum(ranks.values()) - 1) < 1e-9


def test_republished_values(spark, small_dir):
    copies = defaultdict(list)
    for source in ("raw_topic", "enriched_topic"):
        for r in spark.read.parquet(f"{small_dir}/{source}.parquet").where(F.col("value").isNotNull()).collect():
            copies[source, r["topic"], bytes(r["value"])].append((r["timestamp"], r["partition"], r["offset"]))
    expected = {(s, t, min(c)[1:], max(c)[1:], len(c)) for (s, t, _), c in copies.items() if len(c) > 1}
    found = topics.republished_records(spark, small_dir).collect()
    assert expected and {(r[0], r[1], (r["first_partition"], r["first_offset"]), (r["last_partition"], r["last_offset"]), r["copies"]) for r in found} == expected
