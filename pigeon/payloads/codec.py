"""Spark columns for the topic payloads (see ``wire`` for the format)."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pigeon.payloads import wire

# Workers need not have the package installed: the codec module travels
# with the UDFs.
cloudpickle.register_pickle_by_value(sys.modules[wire.__name__])

ENVELOPE = T.StructType(
    [
        T.StructField("schema", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("decoded", T.BooleanType()),
    ]
)

SMS_WIRE = T.StructType(
    [T.StructField(n, T.StringType()) for n in wire._SMS_STRINGS]
    + [
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("is_spam", T.BooleanType()),
        T.StructField("sms_seconds", T.LongType()),
        T.StructField("sms_nanos", T.IntegerType()),
        T.StructField("processed_seconds", T.LongType()),
        T.StructField("processed_nanos", T.IntegerType()),
        T.StructField("decoded", T.BooleanType()),
    ]
)

# The decoders are pure functions, but they are declared non-deterministic so
# that the optimizer neither copies them into pushed-down filters (decoding
# every record twice) nor moves them below a repartition into fewer tasks.
_decode_envelopes = F.arrow_udf(wire.decode_envelopes, ENVELOPE).asNondeterministic()
_decode_sms = F.arrow_udf(wire.decode_sms, SMS_WIRE).asNondeterministic()
_encode_envelopes = F.arrow_udf(wire.encode_envelopes, T.BinaryType())
_encode_sms = F.arrow_udf(wire.encode_sms, T.BinaryType())


def decode_envelope(value: Column | str = "value") -> Column:
    """Struct of (schema, content, decoded) from raw-envelope bytes."""
    return _decode_envelopes(F.col(value) if isinstance(value, str) else value)


def decode_sms(value: Column | str = "value") -> Column:
    """Struct of the enriched message's wire fields from its bytes."""
    return _decode_sms(F.col(value) if isinstance(value, str) else value)


def encode_envelope(schema: Column, content: Column) -> Column:
    """Raw-envelope bytes from a header and one CSV record."""
    return _encode_envelopes(schema, content)


def encode_sms(prefix: str = "") -> Column:
    """Enriched-message bytes from the twelve message columns."""
    cols = [F.col(prefix + n).alias(n) for n in wire._SMS_STRINGS] + [
        F.col(prefix + "latitude").cast("float").alias("latitude"),
        F.col(prefix + "longitude").cast("float").alias("longitude"),
        F.col(prefix + "is_spam").alias("is_spam"),
        F.unix_micros(prefix + "sms_timestamp").alias("sms_timestamp"),
        F.unix_micros(prefix + "processed_timestamp").alias("processed_timestamp"),
    ]
    return _encode_sms(F.struct(*cols))


def in_time_range(seconds: Column) -> Column:
    """Whether epoch seconds fall in the years 1 to 9999, which timestamps can show."""
    return seconds.between(-62_135_596_800, 253_402_300_799)


def _stamp(seconds: Column, nanos: Column) -> Column:
    """The timestamp of protobuf seconds and nanoseconds; NULL if out of range."""
    micros = F.try_multiply(F.when(in_time_range(seconds), seconds), F.lit(1_000_000))
    return F.timestamp_micros(micros + F.floor(F.coalesce(nanos, F.lit(0)) / F.lit(1000)))


def sms_columns(decoded: str = "_m") -> list[Column]:
    """The twelve message columns (table types) from a decoded struct."""
    d = f"{decoded}."
    return [
        F.col(d + "sender").alias("sender"),
        F.col(d + "recipient").alias("recipient"),
        F.col(d + "sender_norm").alias("sender_norm"),
        F.col(d + "recipient_norm").alias("recipient_norm"),
        _stamp(F.col(d + "sms_seconds"), F.col(d + "sms_nanos")).alias("sms_timestamp"),
        _stamp(F.col(d + "processed_seconds"), F.col(d + "processed_nanos")).alias(
            "processed_timestamp"
        ),
        F.col(d + "country").alias("country"),
        F.col(d + "country_name").alias("country_name"),
        F.col(d + "latitude").cast("double").alias("latitude"),
        F.col(d + "longitude").cast("double").alias("longitude"),
        F.col(d + "content").alias("content"),
        F.col(d + "is_spam").alias("is_spam"),
    ]
