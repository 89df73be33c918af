"""The enrichment job over stored landed records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pigeon.operators.enrich import enrich_messages
from pigeon.plans._shared import tables


def batch_sms_enrichment(
    spark: SparkSession,
    folder: str,
    on_bad: str = "drop",
    processed_at: _dt.datetime | None = None,
) -> DataFrame:
    """Normalise and enrich every landed row into the flat message table.

    Repeated rows stay; bad rows are set aside (``on_bad="fail"`` makes them
    fail the query instead).  ``run_batch_job`` below is the CSV-in, CSV-out job.
    """
    t = tables(spark, folder)
    return enrich_messages(
        t.sms_raw, t.countries, t.spam_numbers, on_bad=on_bad, processed_at=processed_at
    )


def run_batch_job(
    spark: SparkSession,
    input_dir: str,
    countries_csv: str,
    spam_csv: str,
    output_dir: str,
    on_bad: str = "fail",
    quarantine_dir: str | None = None,
    max_files: int | None = None,
    processed_at: _dt.datetime | None = None,
) -> None:
    """The batch enrichment job: landed CSV folder in, message CSV folder out.

    Reads the folder with its header (every column as text), enriches, and
    writes CSV with a header, replacing earlier output; content is written
    untrimmed.  Bad rows fail the job by default; with ``quarantine_dir``
    they are written there with their reason and the rest loads.
    ``max_files`` caps the number of output files.
    """
    from pigeon.operators.records import normalise
    from pigeon.sinks.batch import write_csv_table
    from pigeon.sources.files import read_countries_csv, read_landed_csv, read_spam_numbers_csv

    raw = read_landed_csv(spark, input_dir)
    countries = read_countries_csv(spark, countries_csv)
    spam = read_spam_numbers_csv(spark, spam_csv)
    if quarantine_dir:
        bad = normalise(raw).where("bad_reason IS NOT NULL").select(
            "content", "country", "recipient", "sender", "timestamp", "bad_reason"
        )
        write_csv_table(bad, quarantine_dir)
        on_bad = "drop"
    enriched = enrich_messages(raw, countries, spam, on_bad=on_bad, processed_at=processed_at)
    write_csv_table(enriched, output_dir, max_files)
