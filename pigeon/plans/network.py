"""The contact graph: components, reach of spam senders, and hub ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.operators.graph import connected_components, pagerank, reach_within
from pigeon.operators.lookups import small_side, spam_list
from pigeon.plans._shared import messages, tables


def _message_edges(spark: SparkSession, folder: str) -> DataFrame:
    return messages(spark, folder, with_spam=False).select(
        F.col("sender_norm").alias("src"), F.col("recipient_norm").alias("dst")
    )


def contact_graph_components(spark: SparkSession, folder: str, large: int = 100_000) -> DataFrame:
    """Phone numbers grouped by who texted whom, labelled by the smallest number.

    Sizes of components over ``large`` numbers are few and go to every task, so
    that the numbers of a giant component need not meet in one.
    """
    # A number whose partner has no digits is still a vertex: it gets a loop.
    src = F.when(F.length("src") > 0, F.col("src"))
    dst = F.when(F.length("dst") > 0, F.col("dst"))
    edges = _message_edges(spark, folder).select(
        F.coalesce(src, dst).alias("src"), F.coalesce(dst, src).alias("dst")
    ).where(F.col("src").isNotNull())
    comp = connected_components(spark, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    giants = small_side(sizes.where(F.col("component_size") > large))
    others = comp.join(giants, "component", "left_anti").join(sizes.where(F.col("component_size") <= large), "component")
    return comp.join(giants, "component").unionByName(others).select(
        F.col("vertex").alias("number_norm"), "component", "component_size"
    )


def spam_reach(spark: SparkSession, folder: str, max_hops: int = 3) -> DataFrame:
    """Numbers reachable from listed spam senders within ``max_hops`` messages."""
    m = _message_edges(spark, folder)
    edges = m.where((F.length("src") > 0) & (F.length("dst") > 0))
    listed = small_side(spam_list(tables(spark, folder).spam_numbers).select("spam_norm"))
    sources = (
        m.select(F.col("src").alias("vertex"))
        .distinct()
        .join(listed, F.col("vertex") == listed["spam_norm"], "left_semi")
    )
    r = reach_within(spark, edges, sources, max_hops)
    return r.select(
        F.col("vertex").alias("number_norm"), F.col("hops").cast("int").alias("hops"), "sources_at_min"
    )


def phone_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of phone numbers in the message graph."""
    m = _message_edges(spark, folder)
    named_src, named_dst = F.length("src") > 0, F.length("dst") > 0
    edges = m.where(named_src & named_dst).withColumn("weight", F.lit(1.0))
    # Numbers whose partners have no digits are vertices without edges.
    alone = m.where(named_src != named_dst).select(F.when(named_src, F.col("src")).otherwise(F.col("dst")).alias("vertex"))
    return pagerank(spark, edges, alone=alone).select(F.col("vertex").alias("number_norm"), "score")
