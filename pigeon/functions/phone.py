"""Phone-number normalisation and quality checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that is not a decimal digit of the Basic Multilingual
# Plane.  Digits of any script count (Arabic-Indic, full-width, ...); digits
# above U+FFFF do not.
NON_DIGIT = r"[\P{Nd}\x{10000}-\x{10FFFF}]"


def digits(c: Column | str) -> Column:
    """The number with every non-digit character removed; NULL stays NULL.

    No dialling-code logic: ``+65 (9) 1`` becomes ``6591``.
    """
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, NON_DIGIT, "")


def phone_issue(c: Column | str) -> Column:
    """Classify a raw number by the first problem it shows.

    'null', 'no_digits' (no decimal digit of any script), 'non_ascii_digits'
    (a decimal digit outside 0-9), 'other_characters' (anything beyond digits,
    '+', '-', space and parentheses), else 'ok'.
    """
    v = F.col(c) if isinstance(c, str) else c
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(~v.rlike(r"\p{Nd}"), F.lit("no_digits"))
        .when(v.rlike(r"[\p{Nd}&&[^0-9]]"), F.lit("non_ascii_digits"))
        .when(v.rlike(r"[^0-9+\- ()]"), F.lit("other_characters"))
        .otherwise(F.lit("ok"))
    )
