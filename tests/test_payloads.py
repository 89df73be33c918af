"""Wire format and per-record CSV envelopes."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from pigeon.operators.topics import raw_record_reason
from pigeon.payloads import codec
from pigeon.payloads.envelope import csv_record, parse_records, record_fields
from pigeon.schemas import RAW_FIELDS

ENVELOPE_DDL = "schema string, content string"


def parse_rows(spark, rows, trim=True):
    df = spark.createDataFrame(rows, ENVELOPE_DDL).withColumn("ok", F.lit(True))
    out = parse_records(df, "schema", "content", "ok", trim=trim)
    return [tuple(r[f] for f in RAW_FIELDS) + (r.error,) for r in out.collect()]


def python_parse(schema, content):
    """Brute force: the first RFC 4180 record, fields trimmed, looked up by header."""
    names = schema.split(",")
    rows = list(csv.reader(io.StringIO(content.lstrip("\r\n")), skipinitialspace=True))
    rec = [x.strip("".join(chr(i) for i in range(33))) for x in (rows[0] if rows else [""])]
    if any(f not in names for f in RAW_FIELDS):
        return (None,) * 5 + ("missing_column",)
    if len(rec) < len(names):
        return (None,) * 5 + ("short_record",)
    return tuple(rec[names.index(f)] for f in RAW_FIELDS) + (None,)


HEADER = "content,country,recipient,sender,timestamp"

# Made-up records covering the CSV corner cases.
CASES = [
    (HEADER, 'hi,NA,80-1,80-2,15'),
    ("sender,recipient,timestamp,country,content", '80-2,80-1,15,NA,"a, ""b"""'),
    (HEADER, ' " a " ,X,1,2,3'),
    (HEADER, ',X,1,2,3'),
    (HEADER, '\n\n"line\nbreak",X,1,2,3\nsecond,Y,4,5,6'),
    (HEADER, 'a,b,c'),
    (HEADER, ''),
    ("content,country,recipient,sender", 'a,b,c,d'),
    ("content,country,recipient,sender,Timestamp", 'a,b,c,d,e'),
    (HEADER + ",msg_ref", 'a,b,c,d,e,ref1'),
    (HEADER + ",msg_ref", 'a,b,c,d,e'),
    (HEADER, 'a,b,c,d,e,extra'),
    (HEADER, '"x"  ,b,c,d,e\r\n'),
    (HEADER, 'back\\slash,"quo""te",c,d,15'),
    ("timestamp,content,country,recipient,sender", '   99,  padded  ,\tb\t,c,d'),
]


def test_envelope_records_parse_like_rfc4180(spark):
    got = parse_rows(spark, CASES)
    want = [python_parse(s, c) for s, c in CASES]
    assert got == want


def test_filters_on_parsed_fields_do_not_parse_again(spark):
    # Made-up records, with texts that are NULL or repeated.
    rows = [(HEADER, "hi,NA,80-1,80-2,15"), (HEADER, "hi,NA,80-1,80-2,15"), (HEADER, None), (None, "a,b,c,d,15"), (HEADER, ",,,,x")]
    df = spark.createDataFrame(rows, ENVELOPE_DDL).withColumn("ok", F.lit(True))
    good = parse_records(df, "schema", "content", "ok").where(raw_record_reason().isNull() & (F.length("sender") > 0))
    assert [tuple(r[f] for f in RAW_FIELDS) for r in good.collect()] == [("hi", "NA", "80-1", "80-2", "15")] * 2
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_odd_records_are_split_as_written(spark):
    # Made-up texts with stray quotes, blanks and line breaks, and their fields as written.
    cases = {
        "": [""], ",a,": ["", "a", ""], "\r\n\n,a\nb": ["", "a"], '"a,b': ["", "b"], '"a"b"",c': ['ab""', "c"],
        ' "a""b" ,"" , x y ': ['a"b', "", " x y "], 'a"b,c"d': ['a"b', 'c"d'], '"a\r\nb",c\r\nd': ["a\r\nb", "c"],
        '"a"\t"b",""""': ['a\t"b"', '"'], "\n \n\"a\",b": [" "], "a," * 9999: ["a"] * 9999 + [""],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    fields = df.select("text", record_fields(F.col("text"), trim=False).alias("fields"))
    assert {r.text: r.fields for r in fields.collect()} == cases


def test_bad_envelopes_are_undecodable(spark):
    df = spark.createDataFrame(
        [(None,), (bytearray(b"\xff\xfe\x9f"),), (bytearray(b"\x0a\x2a\x63"),)], "value binary"
    )
    dec = df.select(codec.decode_envelope("value").alias("e")).select("e.decoded")
    assert [r.decoded for r in dec.collect()] == [False, False, False]


def test_envelope_bytes_are_the_proto3_encoding(spark):
    df = spark.createDataFrame([("a,b", "1,2")], ENVELOPE_DDL)
    value = df.select(codec.encode_envelope(F.col("schema"), F.col("content")).alias("v")).first().v
    assert bytes(value) == b"\x0a\x03a,b\x12\x031,2"


def test_csv_records_round_trip_exactly(spark):
    # Made-up values with every character that needs quoting.
    values = [
        ("  padded  ", "NA", "80-1", "+80 2", "15"),
        ('say "hi", ok', "", None, "tel:1", " 1"),
        ("two\r\nlines", "\tX", "a\\b", "ünïcödé �", "-1"),
    ]
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in RAW_FIELDS))
    text = df.select(F.lit(HEADER).alias("schema"), csv_record([F.col(c) for c in RAW_FIELDS]).alias("content"))
    back = parse_records(text.withColumn("ok", F.lit(True)), "schema", "content", "ok", trim=False)
    got = sorted(tuple(r[c] for c in RAW_FIELDS) for r in back.collect())
    want = sorted(tuple("" if v is None else v for v in row) for row in values)
    assert got == want
    # Python's CSV reader agrees on the text.
    for r in text.collect():
        assert len(next(csv.reader(io.StringIO(r.content)))) == 5


def test_enriched_message_round_trip_and_defaults(spark):
    ts = dt.datetime(2026, 5, 14, 10, 0, 1)
    rows = [
        ("80-1", "80 2", "801", "802", ts, ts, "NA", "Namibia", 103.819836, -22.5, "hi", True),
        ("80-1", "80 2", "801", "802", ts, ts, "ZZ", None, None, None, None, False),
    ]
    ddl = (
        "sender string, recipient string, sender_norm string, recipient_norm string, "
        "sms_timestamp timestamp, processed_timestamp timestamp, country string, "
        "country_name string, latitude double, longitude double, content string, is_spam boolean"
    )
    df = spark.createDataFrame(rows, ddl)
    wire = df.select(codec.encode_sms().alias("value"))
    back = wire.withColumn("_m", codec.decode_sms("value")).select(*codec.sms_columns("_m")).collect()
    a, b = sorted(back, key=lambda r: r.country)
    assert a.country == "NA" and a.country_name == "Namibia" and a.is_spam is True
    assert a.latitude == 103.81983947753906
    assert a.sms_timestamp == ts
    assert b.country_name == "" and b.latitude == 0.0 and b.content == "" and b.is_spam is False


def test_enriched_decode_of_fixed_bytes(spark):
    # sender "8" (field 1), sms_timestamp {seconds: 300} (field 5), is_spam (field 12),
    # and an unknown field 13, which is ignored.
    raw = b"\x0a\x018" + b"\x2a\x03\x08\xac\x02" + b"\x60\x01" + b"\x68\x05"
    df = spark.createDataFrame([(bytearray(raw),), (bytearray(raw[:4]),)], "value binary")
    out = df.withColumn("_m", codec.decode_sms("value")).select("_m.decoded", *codec.sms_columns("_m")).collect()
    ok, cut = out
    assert ok.decoded and ok.sender == "8" and ok.is_spam and ok.recipient == ""
    assert ok.sms_timestamp == dt.datetime(1970, 1, 1, 0, 5) and ok.processed_timestamp is None
    assert not cut.decoded
