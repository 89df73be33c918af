"""Reports on landed files and records: deliveries, bad rows, quality, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize, work_dir
from pigeon.functions.text import code_points, has_word
from pigeon.operators.records import RECORD_ID, first_deliveries, normalise
from pigeon.operators.ordering import running_max_before
from pigeon.plans._shared import tables


def bad_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records the enrichment rules reject, with the reason.

    One row per distinct bad record; ``copies`` counts how often it is
    listed.  Copies of a record are identical, so grouping by its values
    keeps one row per record.
    """
    df = normalise(tables(spark, folder).sms_raw).where(F.col("bad_reason").isNotNull())
    return (
        df.groupBy(*RECORD_ID, "sender", "recipient", "timestamp", F.col("bad_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(*RECORD_ID, "sender", "recipient", "timestamp", "reason", "copies")
    )


def file_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file delivery: records, bad records and send-time range of good ones."""
    df = normalise(tables(spark, folder).sms_raw)
    good = F.col("bad_reason").isNull()
    agg = df.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("listed_rows"),
        F.count_distinct("record_no").alias("records"),
        F.count_distinct(F.when(~good, F.col("record_no"))).alias("bad_records"),
        F.min(F.when(good, F.col("sms_timestamp"))).alias("first_sms"),
        F.max(F.when(good, F.col("sms_timestamp"))).alias("last_sms"),
    )
    micros = F.unix_micros("landed_at") - F.unix_micros("last_sms")
    delay = (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)
    return agg.withColumn("landing_delay_seconds", delay.cast("long"))


def content_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file delivery, texts with encoding damage, entities, line breaks or no words."""
    c = F.col("content")
    return (
        tables(spark, folder)
        .sms_raw.groupBy("source_file", "landed_at")
        .agg(
            F.count_if(F.contains(c, F.lit("�"))).alias("replacement_chars"),
            F.count_if(c.rlike(r"&(?:[A-Za-z]+|#[0-9]+);")).alias("html_entities"),
            F.count_if(c.rlike(r"[\r\n]")).alias("line_breaks"),
            F.count_if(~has_word(c)).alias("no_words"),
            F.count_if(code_points(c) > 160).alias("over_160"),
            F.count_if(c.isNull()).alias("null_content"),
        )
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once, or with records listed twice."""
    return (
        tables(spark, folder)
        .sms_raw.groupBy("source_file")
        .agg(
            F.count_distinct("landed_at").alias("deliveries"),
            F.count(F.lit(1)).alias("listed_rows"),
            F.count_distinct("landed_at", "record_no").alias("records"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where((F.col("deliveries") > 1) | (F.col("listed_rows") > F.col("records")))
    )


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each landed record, from the file's earliest delivery."""
    return first_deliveries(tables(spark, folder).sms_raw).select(
        "source_file", "record_no", "landed_at", "content", "country", "recipient", "sender", "timestamp"
    )


def late_arrivals(spark: SparkSession, folder: str, delay: int = 600) -> DataFrame:
    """Records over ``delay`` seconds behind the latest send time seen before them.

    Arrival order is (landed_at, source_file, record_no).  These are the rows
    a watermark of that delay would drop.  The running maximum is computed
    as a distributed scan (see ``running_max_before``), not in one task.
    """
    recs = (
        normalise(tables(spark, folder).sms_raw)
        .where(F.col("bad_reason").isNull())
        .select(*RECORD_ID, F.unix_seconds("sms_timestamp").alias("secs"))
        .dropDuplicates(RECORD_ID)
    )
    scanned = running_max_before(
        spark, recs, order=["landed_at", "source_file", "record_no"], value="secs", out="_seen"
    )
    return (
        scanned.withColumn("behind_seconds", F.col("_seen") - F.col("secs"))
        .where(F.col("behind_seconds") > delay)
        .select(
            *RECORD_ID,
            F.timestamp_seconds("secs").alias("sms_timestamp"),
            F.timestamp_seconds("_seen").alias("max_seen"),
            "behind_seconds",
        )
    )


def load_with_quarantine(
    spark: SparkSession, folder: str, messages_path: str, quarantine_path: str
) -> None:
    """Load landed rows: enriched good rows to one table, bad records to another.

    The message table gets every good row (repeats kept); the quarantine
    table gets one row per distinct bad record with its reason and number of
    copies, so the rest can load while bad records are traced.
    """
    from pigeon.plans.enrichment import batch_sms_enrichment

    batch_sms_enrichment(spark, folder, on_bad="drop").write.mode("overwrite").parquet(messages_path)
    bad_row_quarantine(spark, folder).write.mode("overwrite").parquet(quarantine_path)


def producer_delivery_audit(spark: SparkSession, folder: str, requests_path: str | None = None) -> DataFrame:
    """Landed files against what producers say they sent, per producer.

    Traces lost, short and bad deliveries to their source.  Files without a
    manifest row belong to the producer NULL.  A surplus in one file never
    offsets what another lacks.  The missing and short files are stored under
    ``requests_path`` (or a new folder in the shared checkpoint folder), to ask
    for them again.
    """
    t = tables(spark, folder)
    landed = (
        normalise(first_deliveries(t.sms_raw))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("landed"), F.count_if(F.col("bad_reason").isNotNull()).alias("bad"))
    )
    # One row per file, also where the manifest repeats a name.
    listed = t.file_manifest.groupBy(F.col("source_file").alias("listed_file")).agg(
        F.min("producer").alias("producer"), F.max("records").alias("stated"), F.lit(True).alias("listed")
    )
    missing = F.greatest(F.col("stated") - F.coalesce("landed", F.lit(0)), F.lit(0))
    files, _ = materialize(
        spark,
        listed.join(landed, F.col("listed_file").eqNullSafe(F.col("source_file")), "full").select(
            F.coalesce("listed_file", "source_file").alias("source_file"),
            "producer", "listed", "stated", "landed", "bad",
            F.coalesce(missing, F.lit(0)).alias("missing"),
        ),
        "file-deliveries",
    )
    files.where(F.col("listed") & (F.col("landed").isNull() | (F.col("missing") > 0))).select(
        "producer", "source_file", "stated", F.coalesce("landed", F.lit(0)).alias("landed")
    ).write.parquet(requests_path or work_dir(spark, "files-to-request"))
    return files.groupBy("producer").agg(
        F.count("listed").alias("files_listed"),
        F.count_if(F.col("listed") & F.col("landed").isNull()).alias("files_missing"),
        F.count_if(F.col("listed").isNull()).alias("files_unlisted"),
        F.coalesce(F.sum("landed"), F.lit(0)).alias("records_landed"),
        F.sum(F.when(F.col("listed"), F.col("missing")).otherwise(0)).alias("records_missing"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_records"),
    )
