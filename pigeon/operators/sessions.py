"""Activity sessions: events of one key less than ``gap`` seconds apart.

A window ordered by time over each key would send every event of a busy key
(a bulk sender) to one task.  Instead events are cut into short time bins
per key: ordering happens only inside a (key, bin), and what crosses bins
(the latest earlier event, the latest session start) is carried in from
small per-bin aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def sessionize(
    events: DataFrame, key: str, time: str, gap: int = 1800, bin_seconds: int = 300
) -> DataFrame:
    """Add ``session_start`` (a TIMESTAMP) to every event.

    An event starts a session when the key has no event in the ``gap``
    seconds before it.  Equal times belong to one session.  ``time`` is a
    TIMESTAMP column; events with NULL time are dropped.
    """
    e = (
        events.where(F.col(time).isNotNull())
        .withColumn("_t", F.unix_micros(time))
        .withColumn("_bin", F.floor(F.col("_t") / F.lit(bin_seconds * _MICROS)))
    )
    # Latest earlier time of the key inside the bin.  Range frames treat
    # events at the same time alike, whatever order a task sees them in.
    in_bin = Window.partitionBy(key, "_bin").orderBy("_t")
    earlier = in_bin.rangeBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_prev_in_bin", F.max("_t").over(earlier))
    # Latest event of the key in the bins that can reach back ``gap`` seconds.
    bins = e.groupBy(key, "_bin").agg(F.max("_t").alias("_bin_max"))
    reach = gap // bin_seconds + 1
    by_bin = Window.partitionBy(key).orderBy("_bin").rangeBetween(-reach, -1)
    bins = bins.withColumn("_prev_bins", F.max("_bin_max").over(by_bin))
    e = e.join(bins.select(key, "_bin", "_prev_bins"), [key, "_bin"])
    prev = F.greatest("_prev_in_bin", "_prev_bins")
    e = e.withColumn(
        "_start",
        F.when(prev.isNull() | (F.col("_t") - prev >= gap * _MICROS), F.col("_t")),
    )
    # The session an event belongs to started at the latest start up to it.
    e = e.withColumn(
        "_start_in_bin", F.max("_start").over(in_bin.rangeBetween(Window.unboundedPreceding, 0))
    )
    starts = e.groupBy(key, "_bin").agg(F.max("_start").alias("_bin_start"))
    before = Window.partitionBy(key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carried", F.max("_bin_start").over(before))
    e = e.join(starts.select(key, "_bin", "_carried"), [key, "_bin"])
    start = F.timestamp_micros(F.coalesce("_start_in_bin", "_carried"))
    return e.withColumn("session_start", start).drop(
        "_t", "_bin", "_prev_in_bin", "_prev_bins", "_start", "_start_in_bin", "_carried"
    )
