"""The streaming jobs run over the stored topic tables.

Each function streams a stored topic table (as a folder source, which plays
the part of the topic), runs the job until the stored records are
processed, and returns what the job wrote.  Outputs and checkpoints go to a
new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import work_dir
from pigeon.functions.phone import digits
from pigeon.operators.sessions import sessionize
from pigeon.payloads import codec
from pigeon.plans._shared import tables
from pigeon.sinks.stream import FolderSink, read_latest, start_query
from pigeon.sources.topics import read_topic_table_stream
from pigeon.streaming import jobs
from pigeon.streaming.readers import read_word_counts, read_word_count_rows


def _raw_stream(spark, folder, pattern):
    return read_topic_table_stream(
        spark, folder, pattern, table="raw_topic", file_glob="*",
        min_partitions=spark.sparkContext.defaultParallelism,
    )


def _enriched_stream(spark, folder, pattern):
    return read_topic_table_stream(
        spark, folder, pattern, table="enriched_topic", file_glob="*",
        min_partitions=spark.sparkContext.defaultParallelism,
    )


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def decode_published(published: DataFrame) -> DataFrame:
    """Published enriched messages as table rows (topic plus twelve columns)."""
    return published.withColumn("_m", codec.decode_sms("value")).select(
        "topic", *codec.sms_columns("_m")
    )


def streaming_sms_enrichment(
    spark: SparkSession, folder: str, pattern: str = jobs.RAW_TOPIC, out_topic: str = jobs.ENRICHED_TOPIC
) -> DataFrame:
    """Raw envelopes -> parsed, enriched, published protobuf messages.

    Runs with the dead-letter output on, so bad records are set aside
    rather than failing the run.  Returns the published messages, decoded.
    """
    run = work_dir(spark, "sms-enrichment")
    t = tables(spark, folder)
    qs = jobs.start_sms_enrichment(
        _raw_stream(spark, folder, pattern), t.countries, t.spam_numbers,
        FolderSink(f"{run}/topic"), f"{run}/checkpoint", out_topic,
        dead_letters=FolderSink(f"{run}/dead_letters"), interval=None,
    )
    _wait(qs)
    return decode_published(spark.read.parquet(f"{run}/topic"))


def streaming_raw_dead_letters(spark: SparkSession, folder: str, pattern: str = jobs.RAW_TOPIC) -> DataFrame:
    """Raw-topic records the enrichment cannot use, as its dead-letter output."""
    run = work_dir(spark, "raw-dead-letters")
    q = start_query(
        jobs.dead_letter_rows(_raw_stream(spark, folder, pattern)),
        FolderSink(f"{run}/dead_letters"), f"{run}/checkpoint", None,
    )
    _wait(q)
    return spark.read.parquet(f"{run}/dead_letters")


def streaming_word_count(spark: SparkSession, folder: str, pattern: str = jobs.ENRICHED_TOPIC) -> DataFrame:
    """Enriched messages -> word counts per (word, spam, bucket), partial rows summed."""
    run = work_dir(spark, "word-count")
    _wait(jobs.start_word_count(_enriched_stream(spark, folder, pattern), f"{run}/out", f"{run}/checkpoint", None))
    return read_word_counts(spark, f"{run}/out")


def streaming_word_count_final(
    spark: SparkSession, folder: str, pattern: str = jobs.ENRICHED_TOPIC, watermark: str = "10 minutes"
) -> DataFrame:
    """Word counts held back: one final row per key once its bucket is closed."""
    run = work_dir(spark, "word-count-final")
    _wait(jobs.start_final_word_count(
        _enriched_stream(spark, folder, pattern), f"{run}/out", f"{run}/checkpoint", watermark, None
    ))
    return read_word_count_rows(spark, f"{run}/out", partial=False)


def streaming_retry_removal(spark: SparkSession, folder: str, pattern: str = jobs.RAW_TOPIC, delay: int = 900) -> DataFrame:
    """The raw topic without producer retries, so that no message is counted twice."""
    run = work_dir(spark, "retry-removal")
    _wait(jobs.start_retry_removal(_raw_stream(spark, folder, pattern), FolderSink(f"{run}/topic"), f"{run}/checkpoint", delay, None))
    return spark.read.parquet(f"{run}/topic")


def enriched_warehouse_load(spark: SparkSession, folder: str, pattern: str = jobs.ENRICHED_TOPIC) -> DataFrame:
    """Enriched topic -> message table partitioned by send date (plus dead letters)."""
    run = work_dir(spark, "warehouse")
    _wait(jobs.start_warehouse_load(
        _enriched_stream(spark, folder, pattern), f"{run}/messages", f"{run}/dead_letters",
        f"{run}/checkpoint", None,
    ))
    return spark.read.parquet(f"{run}/messages").select(*jobs.WAREHOUSE_COLUMNS, "sms_date")


def streaming_spam_alerts(spark: SparkSession, folder: str, pattern: str = jobs.RAW_TOPIC) -> DataFrame:
    """An alert for every good raw message from a listed spam number."""
    run = work_dir(spark, "spam-alerts")
    t = tables(spark, folder)
    _wait(jobs.start_spam_alerts(
        _raw_stream(spark, folder, pattern), t.countries, t.spam_numbers,
        FolderSink(f"{run}/alerts"), f"{run}/checkpoint", None,
    ))
    return spark.read.parquet(f"{run}/alerts")


def streaming_sliding_word_count(spark: SparkSession, folder: str, pattern: str = jobs.ENRICHED_TOPIC) -> DataFrame:
    """Word counts over ten-minute windows sliding every five minutes."""
    run = work_dir(spark, "sliding-word-count")
    agg = jobs.sliding_word_counts(_enriched_stream(spark, folder, pattern))
    _wait(jobs.start_updates(agg, f"{run}/updates", f"{run}/checkpoint", None))
    return read_latest(spark, f"{run}/updates", ["word", "spam", "window_start"])


def streaming_country_volume(spark: SparkSession, folder: str, pattern: str = jobs.RAW_TOPIC) -> DataFrame:
    """Running message and spam counts per country and five-minute bucket."""
    run = work_dir(spark, "country-volume")
    t = tables(spark, folder)
    agg = jobs.country_volume(_raw_stream(spark, folder, pattern), t.countries, t.spam_numbers)
    _wait(jobs.start_updates(agg, f"{run}/updates", f"{run}/checkpoint", None))
    return read_latest(spark, f"{run}/updates", ["country", "bucket"])


def streaming_sender_sessions(
    spark: SparkSession, folder: str, pattern: str = jobs.ENRICHED_TOPIC, gap: int = 1800
) -> DataFrame:
    """Each sender's activity sessions: messages separated by ``gap`` seconds of silence.

    The stream appends decoded messages to a table; sessions are cut over
    the table with the binned, skew-safe sessionizer.  It sees one row per
    sender and send time, so a bulk sender's rows are merged before they meet.
    """
    run = work_dir(spark, "sender-sessions")
    msgs = jobs.good_messages(_enriched_stream(spark, folder, pattern)).select(
        digits("sender").alias("sender_norm"), "sms_timestamp", "is_spam"
    ).where(F.length("sender_norm") > 0)
    _wait(start_query(msgs, FolderSink(f"{run}/messages"), f"{run}/checkpoint", None))
    events = spark.read.parquet(f"{run}/messages").groupBy("sender_norm", "sms_timestamp").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_spam").alias("spam_messages")
    )
    s = sessionize(events, "sender_norm", "sms_timestamp", gap)
    return s.groupBy("sender_norm", "session_start").agg(
        F.max("sms_timestamp").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("spam_messages").alias("spam_messages"),
    ).select(
        "sender_norm",
        "session_start",
        "session_end",
        "messages",
        "spam_messages",
    )
