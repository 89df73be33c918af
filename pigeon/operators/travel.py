"""Consecutive events of a key that lie too far apart in space for the time between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in kilometres between two points given in degrees, on a sphere."""
    up, across = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    half = F.sqrt(up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), half))


def with_previous(events: DataFrame, key: str, time: str, order: list[str], bin_seconds: int = 300) -> DataFrame:
    """Add ``previous``, the row before each one of the same key as a struct of ``order``.

    ``order`` starts with ``time`` and must tell a key's rows apart.  Rows are ordered only
    within short time bins, and the last row of the bin before is carried over, so
    a very busy key is spread over many tasks.
    """
    row = F.struct(*order)
    binned = events.withColumn("_bin", F.floor(F.unix_seconds(time) / bin_seconds))
    inside = Window.partitionBy(key, "_bin").orderBy(*order)
    last = binned.groupBy(F.col(key).alias("_key"), F.col("_bin").alias("_of")).agg(F.max(row).alias("_last"))
    carried = last.select("_key", "_of", F.lag("_last").over(Window.partitionBy("_key").orderBy("_of")).alias("_carried"))
    return (
        binned.withColumn("_before", F.lag(row).over(inside))
        .join(carried, (F.col(key) == F.col("_key")) & (F.col("_bin") == F.col("_of")))
        .withColumn("previous", F.coalesce("_before", "_carried"))
        .drop("_bin", "_before", "_key", "_of", "_carried")
    )
