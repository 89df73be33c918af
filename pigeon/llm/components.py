"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize, release


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _beside_least(rows: DataFrame, least: DataFrame, usual: float) -> DataFrame:
    """Add to rows (a, b) the smallest vertex ``m`` that ``least`` (k, m, n) names for a.

    A vertex with more than the ``usual`` number of rows would overload the task that
    gets its key.  Few can have that many, so they are served from a broadcast.
    """
    hubs = F.broadcast(least.where(F.col("n") > usual))
    at = F.col("a") == F.col("k")
    others = rows.join(hubs.select("k"), at, "left_anti").join(least.where(F.col("n") <= usual), at)
    return rows.join(hubs, at).unionByName(others).select("a", "b", "m")


def _large_star(edges: DataFrame, usual: float) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")).select(
        F.col("a").alias("k"), F.least("a", "m").alias("m"), "n"
    )
    return _beside_least(around.where(F.col("b") > F.col("a")), least, usual).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame, usual: float) -> DataFrame:
    """Link every smaller neighbour of a vertex, and itself, to the smallest one."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")).select(F.col("a").alias("k"), "m", "n")
    return (
        _beside_least(down, least, usual)
        .where(F.col("b") != F.col("m"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(least.select(F.col("k").alias("a"), F.col("m").alias("b")))
    )


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label the vertices of edges (a, b) with the smallest vertex they reach.

    Returns (vertex, component) for every vertex that has an edge to another
    one.  Each round is written to the shared checkpoint folder; the rounds end
    when one changes nothing.
    """
    state = F.struct(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)).alias("h"),
    )
    edges, path = materialize(spark, edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "components")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before, rows = None, edges.count()
    if not rows:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    while True:
        # About as many rows as an average task gets, with every edge seen from both ends.  A power
        # of two, so that most rounds run the same compiled code.
        usual = 2 ** math.ceil(math.log2(max(1, 2 * rows / tasks)))
        contracted = _small_star(_large_star(edges, usual).distinct(), usual).distinct()
        edges, new_path = materialize(spark, contracted, "components")
        release(spark, path)
        path = new_path
        # Spark drops a round's shuffle files and broadcasts only once the driver has collected its
        # plan, which a driver with memory to spare would put off for many rounds.
        spark._jvm.System.gc()
        after = tuple(edges.agg(state.alias("s")).first()["s"])
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before, rows = after, after[0]
