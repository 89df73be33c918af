"""Batch CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV output keeps values exactly: no trimming, RFC 4180 quoting.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_table(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Write a table as CSV with a header, replacing earlier output.

    ``max_files`` caps the number of output files by merging partitions
    without a shuffle (``coalesce``); that also caps the write parallelism,
    so leave it unset for large outputs.
    """
    if max_files:
        df = df.coalesce(max_files)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
