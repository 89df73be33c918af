"""Readers: stored tables, landed CSV folders, lookup files and topics."""

from pigeon.sources.files import (
    read_countries_csv,
    read_landed_csv,
    read_spam_numbers_csv,
)
from pigeon.sources.tables import Tables
from pigeon.sources.topics import (
    read_kafka_topics,
    read_topic_table_stream,
    topic_matches,
)

__all__ = [
    "Tables",
    "read_countries_csv",
    "read_kafka_topics",
    "read_landed_csv",
    "read_spam_numbers_csv",
    "read_topic_table_stream",
    "topic_matches",
]
