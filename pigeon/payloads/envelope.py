"""Self-describing CSV records: each envelope carries its own header.

Spark's ``from_csv`` needs one schema for all rows, but here every record
names its columns in its own header, in any order.  The record is parsed
with built-in regular expressions and array functions instead, so the
parsing stays in the JVM:

1. cut out the first RFC 4180 record of the text (blank leading lines are
   skipped, quoted fields may hold commas, doubled quotes and line breaks,
   later records are ignored);
2. split it into fields, unquote them and trim characters up to U+0020;
3. look each wanted column up by its position in the comma-split header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeon.schemas import RAW_FIELDS

# One CSV field: optional blanks and quoted sections, then unquoted text.
FIELD = r'(?:[ \t]*+(?:"[^"]*+")++)?+[^,\r\n]*+'
# The first record of a text, after any blank leading lines.
FIRST_RECORD = r"^[\r\n]*+(" + FIELD + r"(?:," + FIELD + r")*+)"
# Characters trimmed from both ends of every field.
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _unquote(f: Column, trim: bool) -> Column:
    # Possessive runs keep the regex engine from recursing once per character.
    quoted = F.regexp_extract(f, r'(?s)^[ \t]*+"((?:[^"]++|"")*+)"', 1)
    rest = F.regexp_extract(f, r'(?s)^[ \t]*+(?:"[^"]*+")++(.*)\z', 1)
    if not trim:
        # Blanks around a quoted value are not part of it.
        rest = F.regexp_replace(rest, r"^[ \t]+\z", "")
    value = F.when(f.rlike(r'^[ \t]*"'), F.concat(F.regexp_replace(quoted, '""', '"'), rest)).otherwise(f)
    return F.regexp_replace(value, _EDGE, "") if trim else value


def record_fields(content: Column, trim: bool = True) -> Column:
    """Array of the unquoted fields of the first record.

    With ``trim`` (the parsing rule of the enrichment job) characters up to
    U+0020 are removed from both ends of every field, even inside quotes;
    without it, values come back exactly as written.
    """
    record = F.regexp_extract(content, FIRST_RECORD, 1)
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit("," + "(" + FIELD + ")"), 1)
    return F.transform(raw, lambda f: _unquote(f, trim))


def header_names(schema: Column, delimiter: str = ",") -> Column:
    """The header's column names, split on the delimiter without regard to quotes."""
    return F.split(schema, "\\Q" + delimiter + "\\E", -1)


def parse_records(
    df: DataFrame,
    schema: str,
    content: str,
    decoded: str,
    fields=RAW_FIELDS,
    trim: bool = True,
    error: str = "error",
) -> DataFrame:
    """Add the wanted fields of each self-describing record, plus ``error``.

    error is NULL for a good record, else 'undecodable', 'missing_column'
    (a wanted name is not in the header, exact case) or 'short_record'
    (fewer fields than header names).  Fields are NULL for a bad record;
    an empty field is an empty string.  The header names and the parsed
    fields are computed once per row and then looked up by position.
    """
    step = df.withColumns(
        {
            "_names": header_names(F.coalesce(F.col(schema), F.lit(""))),
            "_fields": record_fields(F.coalesce(F.col(content), F.lit("")), trim),
        }
    )
    step = step.withColumns({f"_pos_{f}": F.array_position("_names", F.lit(f)).cast("int") for f in fields})
    missing = F.lit(False)
    for f in fields:
        missing = missing | (F.col(f"_pos_{f}") == 0)
    err = (
        F.when(~F.coalesce(F.col(decoded), F.lit(False)), F.lit("undecodable"))
        .when(missing, F.lit("missing_column"))
        .when(F.size("_fields") < F.size("_names"), F.lit("short_record"))
    )
    step = step.withColumn(error, err)
    values = [F.when(F.col(error).isNull(), F.element_at("_fields", F.col(f"_pos_{f}"))).alias(f) for f in fields]
    # Exploding one record gives one row.  With plain columns, the optimizer would copy the
    # parsing into every later filter, once for each mention of a field.
    step = step.withColumn("_record", F.explode(F.array(F.struct(F.col(error), *values))))
    out = step.withColumns({c: F.col("_record")[c] for c in [error, *fields]})
    return out.drop("_names", "_fields", "_record", *[f"_pos_{f}" for f in fields])


def csv_field(c: Column) -> Column:
    """One value written as an RFC 4180 field.

    Values holding a comma, quote, line break or leading/trailing blanks
    are quoted with inner quotes doubled; NULL is written as empty.
    """
    v = F.coalesce(c, F.lit(""))
    needs = v.rlike(r'[",\r\n]') | v.rlike(r"^[\x00-\x20]|[\x00-\x20]\z")
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))).otherwise(v)


def csv_record(cols: list[Column]) -> Column:
    """A CSV record of the columns, comma separated, no line end."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
