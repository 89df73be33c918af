"""Schemas of the records the jobs read and write."""

from pyspark.sql import types as T

# A landed message record: five text fields, exactly as written.
RAW_FIELDS = ["content", "country", "recipient", "sender", "timestamp"]
RAW_MESSAGE = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

# The header every landed file carries, in this order.
RAW_HEADER = ",".join(RAW_FIELDS)

# sms_raw: one row per record of a landed file.
LANDED_RECORD = T.StructType(
    RAW_MESSAGE.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The flat, enriched message table.
ENRICHED_FIELDS = [
    "sender",
    "recipient",
    "sender_norm",
    "recipient_norm",
    "sms_timestamp",
    "processed_timestamp",
    "country",
    "country_name",
    "latitude",
    "longitude",
    "content",
    "is_spam",
]
ENRICHED_MESSAGE = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("sender_norm", T.StringType()),
        T.StructField("recipient_norm", T.StringType()),
        T.StructField("sms_timestamp", T.TimestampType()),
        T.StructField("processed_timestamp", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("content", T.StringType()),
        T.StructField("is_spam", T.BooleanType()),
    ]
)

# Word-count time series.
WORD_COUNT = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("spam", T.BooleanType()),
        T.StructField("sms_timestamp", T.TimestampType()),
        T.StructField("frequency", T.IntegerType()),
    ]
)

# How stored word counts are written: no header, values as they are.
WORD_COUNT_CSV = {"header": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A record of a message topic, with the columns Spark's Kafka source gives.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Lookups, as read from their CSV files.
COUNTRIES_DDL = "country STRING, latitude DOUBLE, longitude DOUBLE, name STRING"
SPAM_NUMBERS_DDL = "spamPhoneNo STRING"
