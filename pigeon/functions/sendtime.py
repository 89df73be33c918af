"""Send times: strict parsing of epoch-second text, and time buckets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else (no padding,
# decimals, exponents or other scripts).
EPOCH_TEXT = r"^[+-]?[0-9]+\z"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the send
# time must fall in years 1 to 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

BUCKET_SECONDS = 300
HOUR_SECONDS = 3600


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_or_null(c: Column | str) -> Column:
    """Epoch seconds of a strictly written, in-range timestamp text, else NULL."""
    v = _c(c)
    n = v.try_cast("long")
    return F.when(
        v.rlike(EPOCH_TEXT) & n.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), n
    )


def is_valid_epoch_text(c: Column | str) -> Column:
    """True when the text is a valid send time; NULL text is not valid."""
    return F.coalesce(epoch_seconds_or_null(c).isNotNull(), F.lit(False))


def parse_send_time(c: Column | str) -> Column:
    """Send time as a TIMESTAMP; NULL where the text is not a valid time."""
    return F.timestamp_seconds(epoch_seconds_or_null(c))


def _floor_to(ts: Column, seconds: int) -> Column:
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def bucket_start(ts: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the epoch-aligned bucket [start, start + seconds) holding ts."""
    return _floor_to(_c(ts), seconds)


def hour_start(ts: Column | str) -> Column:
    """Start of the epoch-aligned hour holding ts."""
    return _floor_to(_c(ts), HOUR_SECONDS)


def run_time(processed_at: _dt.datetime | None = None) -> Column:
    """One processing time, in whole seconds, for every row of a query.

    ``current_timestamp`` is evaluated once per query (and once per
    micro-batch in a stream), so all rows share it.  A fixed value can be
    passed instead, for reproducible runs.
    """
    if processed_at is None:
        return F.date_trunc("second", F.current_timestamp())
    if processed_at.tzinfo is None:
        processed_at = processed_at.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(processed_at.timestamp())))
