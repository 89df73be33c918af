"""Message topics as streaming (or batch) DataFrames.

A topic record has Spark's Kafka columns: key, value, topic, partition,
offset, timestamp, timestampType.  The jobs accept any DataFrame with those
columns, so the same code runs on a Kafka subscription, on a folder of
stored topic records, or on a batch table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.schemas import TOPIC_RECORD


def topic_matches(pattern: str) -> Column:
    """True for records whose topic matches the pattern as a whole.

    This is how a Kafka ``subscribePattern`` chooses topics: ``sms-raw``
    selects only that topic, ``sms-raw.*`` also its replays.
    """
    return F.col("topic").rlike(f"^(?:{pattern})\\z")


def read_kafka_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    pattern: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics by regular expression.

    ``bootstrap_servers`` is required (a comma-separated host list).
    ``options`` passes further source settings through, such as
    ``maxOffsetsPerTrigger`` to bound a micro-batch.  Needs the
    spark-sql-kafka package on the classpath.
    """
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", pattern)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_table_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Stream stored topic records from Parquet files in a folder.

    Each new file is picked up once, in the order files appear, which plays
    the part of new offsets arriving on a topic.  Only records whose topic
    matches ``pattern`` are kept.  ``min_partitions`` spreads each
    micro-batch round-robin over that many tasks (a few large files would
    otherwise be decoded by a few tasks); Kafka's source does the same with
    its ``minPartitions`` option.  ``table`` names one table among others in
    the folder, stored as a single file or as a folder of part files.
    """
    reader = spark.readStream.schema(TOPIC_RECORD).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a glob the path may lead to a file; a plain path has to be a folder.
    path = f"{folder.rstrip('/')}/{{{table}.parquet}}" if table else folder
    df = reader.parquet(path).where(topic_matches(pattern))
    return df.repartition(min_partitions) if min_partitions else df
