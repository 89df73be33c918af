"""Column -> Column building blocks, all built from Spark's own functions."""

from pigeon.functions.phone import digits, phone_issue
from pigeon.functions.sendtime import (
    bucket_start,
    epoch_seconds_or_null,
    hour_start,
    is_valid_epoch_text,
    parse_send_time,
    run_time,
)
from pigeon.functions.text import (
    code_points,
    has_word,
    text_form,
    word_count,
    words,
)

__all__ = [
    "bucket_start",
    "code_points",
    "digits",
    "epoch_seconds_or_null",
    "has_word",
    "hour_start",
    "is_valid_epoch_text",
    "parse_send_time",
    "phone_issue",
    "run_time",
    "text_form",
    "word_count",
    "words",
]
