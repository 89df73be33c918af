"""CSV readers for landed message files and the two lookup files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.schemas import COUNTRIES_DDL, RAW_FIELDS, SPAM_NUMBERS_DDL

# The dialect of landed message files: a header row, '"' quotes and
# backslash escapes (Spark's default), values possibly spanning lines.
LANDED_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_landed_csv(
    spark: SparkSession,
    path: str,
    options: dict[str, str] | None = None,
    with_file_name: bool = False,
) -> DataFrame:
    """Read a folder of landed message CSV files, every column as text.

    All files must have the same header, in any order of the columns; a file
    with a different one fails the read rather than mix up its columns.  An
    empty unquoted field reads as NULL.  With ``with_file_name`` the source
    file's name is kept in ``source_file``.
    """
    opts = dict(LANDED_CSV_OPTIONS)
    opts.update(options or {})
    df = spark.read.options(**opts).csv(path)
    missing = [c for c in RAW_FIELDS if c not in df.columns]
    if missing:
        raise ValueError(f"landed files lack columns {missing}")
    cols = [F.col(c).cast("string").alias(c) for c in RAW_FIELDS]
    if with_file_name:
        cols.append(F.col("_metadata.file_name").alias("source_file"))
    return df.select(*cols)


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the country lookup CSV with a fixed schema.

    Blank coordinates become NULL; the code ``NA`` stays a code.  The header
    must name the schema's columns, otherwise the read fails.
    """
    return (
        spark.read.schema(COUNTRIES_DDL)
        .options(header="true", enforceSchema="false", mode="FAILFAST",
                 nullValue="")
        .csv(path)
    )


def read_spam_numbers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the spam number list CSV, numbers kept as text."""
    return (
        spark.read.schema(SPAM_NUMBERS_DDL)
        .options(header="true", enforceSchema="false", mode="FAILFAST",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
