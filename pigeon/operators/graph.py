"""Graph algorithms over the contact graph, as iterative DataFrame jobs.

Vertices are normalised phone numbers and edges are messages.  Every
algorithm keeps one row per vertex (or per vertex and source) and moves
data with joins and aggregations only; each round's result is checkpointed
to the shared checkpoint folder so lineage stays short and a lost executor
costs one round, not the whole run.  High-degree vertices (help desks, bulk
senders) only appear as join keys on the edge side, where AQE's skew-join
handling splits them.

The edge and per-vertex tables that every round reads are written as
tables bucketed on their join keys, with as many buckets as shuffle
partitions: a round then joins edges to the current labels or ranks
without moving either, and in PageRank the only shuffle left is of the
partially summed contributions.  Hubs, whose edges would overfill one
bucket, are kept out of the bucketed table and joined against their own
broadcast rows instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize, release, work_dir
from pigeon.operators.lookups import small_side


# Target size of one bucket of a round table.
ROWS_PER_BUCKET = 1_000_000


class _Rounds:
    """Materialises each round's result in the shared checkpoint folder and
    releases the previous round's folder once it is no longer read."""

    def __init__(self, spark: SparkSession, name: str, rows_per_bucket: int = 0):
        self.spark = spark
        self.name = name
        self.rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
        self.parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = self.parts
        self.live: dict[str, tuple[str, str | None]] = {}

    def size_for(self, rows: int) -> None:
        """Use as many buckets as shuffle partitions, but no more than the
        data fills: about ROWS_PER_BUCKET rows each.  Large graphs get one
        bucket per shuffle partition (co-partitioned joins); small ones are
        not scattered over hundreds of near-empty files every round."""
        self.buckets = max(1, min(self.parts, -(-rows // self.rows_per_bucket)))

    def _swap(self, slot: str, path: str, table: str | None) -> None:
        old = self.live.get(slot)
        self.live[slot] = (path, table)
        if old:
            old_path, old_table = old
            if old_table:
                self.spark.sql(f"DROP TABLE IF EXISTS {old_table}")
            release(self.spark, old_path)

    def cut(self, df: DataFrame, slot: str = "state") -> DataFrame:
        """Write the round's result as Parquet and read it back."""
        out, path = materialize(self.spark, df, f"{self.name}-{slot}")
        self._swap(slot, path, None)
        return out

    def bucketed(self, df: DataFrame, key: str, slot: str) -> DataFrame:
        """Write the result as a table bucketed (and sorted) by ``key``.

        Tables bucketed on their join keys into the same number of buckets
        as the shuffle partitions join each other, and the output of an
        aggregation on that key, without a shuffle.
        """
        path = work_dir(self.spark, f"{self.name}-{slot}")
        safe = "".join(ch if ch.isalnum() else "_" for ch in f"{self.name}_{slot}")
        table = f"pigeon_{safe}_{uuid.uuid4().hex[:12]}"
        (
            # Dealt by the buckets' own hash first, so each bucket is one file.
            df.repartition(self.buckets, key)
            .write.bucketBy(self.buckets, key)
            .sortBy(key)
            .option("path", path)
            .mode("overwrite")
            .saveAsTable(table)
        )
        self._swap(slot, path, table)
        return self.spark.table(table)


def _split_hubs(rounds: _Rounds, edges: DataFrame, key: str, slot: str):
    """Split edges into (hubs, hub_edges, other_edges bucketed by ``key``).

    A hub is a ``key`` holding more edges than an average bucket (a bulk
    sender, a help desk).  Bucketing would put all of a hub's edges in one
    task, so hub edges are kept apart, spread evenly, and joined against
    the hubs' own rows, which are broadcast: there are at most as many hubs
    as buckets, since their edges cannot add up to more than all edges.
    Also sizes the round tables' buckets to the edge count.
    """
    total = edges.count()
    rounds.size_for(total)
    degree = edges.groupBy(key).agg(F.count(F.lit(1)).alias("_deg"))
    hubs = rounds.cut(
        degree.where(F.col("_deg") > F.lit(total / rounds.buckets)).select(F.col(key).alias("_hub")),
        f"{slot}-hubs",
    )
    hub_edges = rounds.cut(
        edges.join(F.broadcast(hubs), edges[key] == hubs["_hub"], "left_semi"), f"{slot}-hub-edges"
    )
    others = rounds.bucketed(
        edges.join(F.broadcast(hubs), edges[key] == hubs["_hub"], "left_anti"), key, f"{slot}-others"
    )
    return hubs, hub_edges, others


def _hub_rows(table: DataFrame, key: str, hubs: DataFrame) -> DataFrame:
    """The rows of the hubs (at most one per bucket), marked for broadcast."""
    return F.broadcast(table.join(F.broadcast(hubs), table[key] == hubs["_hub"], "left_semi"))


def _numbered(rounds: _Rounds, vertices: DataFrame) -> DataFrame:
    """Give every vertex its own number ``id``, in no order of the names.

    Rounds move numbers, which take less room than names.
    """
    mixed = vertices.sortWithinPartitions(F.xxhash64("vertex"))
    return rounds.cut(mixed.withColumn("id", F.monotonically_increasing_id()), "names")


def _look_up(rounds: _Rounds, df: DataFrame, n: int, key: str, table: DataFrame, table_key: str, value: str) -> DataFrame:
    """Add ``_found`` to ``n`` rows: the ``value`` of the row of ``table`` with this ``key``, or NULL.

    A hub, or the number that a large component shares, would send its rows to one
    task.  Keys with more rows than an average partition (at most as many as there
    are partitions) are looked up in a broadcast of their own rows.
    """
    found = table.select(F.col(table_key).alias("_key"), F.col(value).alias("_found"))

    def joined(part, rows):
        return part.join(rows, part[key] == rows["_key"], "left").drop("_key")

    if n <= rounds.rows_per_bucket:
        return joined(df, found)
    df = rounds.cut(df, f"looked-up-{uuid.uuid4().hex[:8]}")
    counts = df.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    hot = F.broadcast(counts.where(F.col("_n") > n / rounds.parts).select("_hot"))
    hot_rows = F.broadcast(found.join(hot, found["_key"] == hot["_hot"], "left_semi"))
    return joined(df.join(hot, df[key] == hot["_hot"], "left_semi"), hot_rows).unionByName(
        joined(df.join(hot, df[key] == hot["_hot"], "left_anti"), found)
    )


def connected_components(
    spark: SparkSession, edges: DataFrame, max_rounds: int = 100, rows_per_bucket: int = 0
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` has columns src, dst.  Direction and repetition do not matter.
    Each round merges every vertex into its neighbour with the smallest number
    and keeps the edges between merged vertices once.  Numbers are in random
    order, so long chains shrink as fast as dense parts, and all rounds together
    cost little more than the first.  Components are never returned in parts:
    edges left after ``max_rounds`` rounds raise an error.  Returns (vertex, component).
    """
    rounds = _Rounds(spark, "components", rows_per_bucket)
    pairs = rounds.cut(edges.select("src", "dst").distinct(), "pairs")
    ends = pairs.select(F.col("src").alias("vertex")).unionByName(pairs.select(F.col("dst").alias("vertex")))
    names = _numbered(rounds, ends.distinct())

    def renamed(links, n, table, key, value):
        """Edges between the values found for both ends, once each, and their number."""
        half = _look_up(rounds, links, n, "src", table, key, value).select(F.col("_found").alias("src"), "dst")
        whole = _look_up(rounds, half, n, "dst", table, key, value).where(F.col("src") != F.col("_found"))
        ends = F.least("src", "_found").alias("src"), F.greatest("src", "_found").alias("dst")
        links = rounds.cut(whole.select(*ends).distinct(), "links")
        return links, links.count()

    links, n_links = renamed(pairs, pairs.count(), names, "vertex", "id")
    n, merged = names.count(), []
    for i in range(max_rounds):
        if n_links == 0:
            break
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        into = both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("into"))
        merged.append(rounds.cut(into.select("id", F.least("id", "into").alias("into")), f"merged{i}"))
        links, n_links = renamed(links, n_links, merged[-1], "id", "into")
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds; raise max_rounds")
    last = names.select("vertex", F.col("id").alias("into"))
    if merged:
        # From the last round back, so that each step looks up only the vertices of its round.
        final = merged[-1]
        for i, into in reversed(list(enumerate(merged[:-1]))):
            step = _look_up(rounds, into, into.count(), "into", final, "id", "into")
            final = step.select("id", F.coalesce("_found", "into").alias("into"))
            if i % 8 == 0:
                final = rounds.cut(final, f"final{i}")
        step = _look_up(rounds, last, n, "into", final, "id", "into")
        last = rounds.cut(step.select("vertex", F.coalesce("_found", "into").alias("into")), "last")
    smallest = last.groupBy("into").agg(F.min("vertex").alias("component"))
    return rounds.cut(
        _look_up(rounds, last, n, "into", smallest, "into", "component").select("vertex", F.col("_found").alias("component")),
        "components",
    )


def reach_within(
    spark: SparkSession, edges: DataFrame, sources: DataFrame, max_hops: int, rows_per_bucket: int = 0
) -> DataFrame:
    """Shortest directed hop count from a set of sources, up to ``max_hops``.

    ``edges`` has src, dst; ``sources`` has one column ``vertex``.  The
    frontier holds the (vertex, source) pairs of vertices reached for the
    first time: a source that comes later can't be one at the fewest hops,
    neither here nor further on.  Returns (vertex, hops,
    sources_at_min): the fewest hops from any source, and how many distinct
    sources reach the vertex in that many hops.
    """
    rounds = _Rounds(spark, "reach", rows_per_bucket)
    e = rounds.cut(edges.select("src", "dst").distinct(), "edges")
    hubs, hub_e, e = _split_hubs(rounds, e, "src", "edges")
    reached = rounds.cut(
        sources.select("vertex", F.col("vertex").alias("source"), F.lit(0).alias("hops")), "reached"
    )
    frontier = reached
    for h in range(1, max_hops + 1):
        # Frontier rows of hubs: at most (hubs x sources), checked before
        # they are broadcast against the hubs' edges.
        at_hubs = small_side(frontier.join(F.broadcast(hubs), frontier["vertex"] == hubs["_hub"], "left_semi"))
        step = (
            frontier.join(e, frontier["vertex"] == e["src"])
            .select(F.col("dst").alias("vertex"), "source")
            .unionByName(
                hub_e.join(at_hubs, hub_e["src"] == at_hubs["vertex"]).select(
                    F.col("dst").alias("vertex"), "source"
                )
            )
            .distinct()
            .join(reached.select("vertex"), "vertex", "left_anti")
            .withColumn("hops", F.lit(h))
        )
        frontier = rounds.cut(step, "frontier")
        reached = rounds.cut(reached.unionByName(frontier), "reached")
    return reached.groupBy("vertex", "hops").agg(F.count_distinct("source").alias("sources_at_min"))


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_rounds: int = 200,
    check_every: int = 5,
    rows_per_bucket: int = 0,
    alone: DataFrame | None = None,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; scores sum to 1.

    ``edges`` has src, dst and weight (self-loops allowed).  Solves
    r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / out(u) + D / N), where D
    is the rank held by vertices without out-edges, by power iteration.
    Every round is written as a table bucketed by vertex; every
    ``check_every`` rounds the largest change since the previous round is
    measured and the loop ends below ``tol``; ranks that still move after
    ``max_rounds`` rounds raise an error.  ``alone`` may name further vertices
    (one column), which have no edges.  Returns (vertex, score).
    """
    rounds = _Rounds(spark, "pagerank", rows_per_bucket)
    w = rounds.cut(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "weights")
    names = w.select(F.col("src").alias("vertex"), F.col("weight").alias("out")).unionByName(
        w.select(F.col("dst").alias("vertex"), F.lit(None).cast("double").alias("out"))
    )
    if alone is not None:
        names = names.union(alone.select("*", F.lit(None).cast("double")))
    names = _numbered(rounds, names.groupBy("vertex").agg(F.sum("out").alias("out")))
    n = names.count()
    n_edges = w.count()
    half = _look_up(rounds, w, n_edges, "dst", names, "vertex", "id").select("src", F.col("_found").alias("dst"), "weight")
    senders = names.select("vertex", F.struct("id", "out").alias("sender"))
    norm = rounds.cut(
        _look_up(rounds, half, n_edges, "src", senders, "vertex", "sender").select(
            F.col("_found.id").alias("src"), "dst", (F.col("weight") / F.col("_found.out")).alias("p")
        ),
        "edges",
    )
    hubs, hub_norm, norm = _split_hubs(rounds, norm, "src", "edges")
    vertices = rounds.bucketed(names.select(F.col("id").alias("vertex"), F.col("out").isNull().alias("dangling")), "vertex", "vertices")
    ranks = rounds.bucketed(vertices.withColumn("score", F.lit(1.0 / max(1, n))), "vertex", "ranks0")
    for i in range(1, max_rounds + 1):
        mass = ranks.agg(
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)).alias("_D")
        )
        hub_ranks = _hub_rows(ranks, "vertex", hubs)
        contrib = (
            norm.join(ranks, norm["src"] == ranks["vertex"])
            .select("dst", "p", "score")
            .unionByName(
                hub_norm.join(hub_ranks, hub_norm["src"] == hub_ranks["vertex"]).select("dst", "p", "score")
            )
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("score")).alias("_in"))
        )
        new = (
            vertices.join(contrib, vertices["vertex"] == contrib["dst"], "left")
            .crossJoin(F.broadcast(mass))
            .select(
                "vertex",
                "dangling",
                (
                    F.lit((1.0 - damping) / max(1, n))
                    + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.col("_D") / F.lit(float(max(1, n))))
                ).alias("score"),
            )
        )
        # Each round reads the last round's ranks twice (dangling mass and
        # contributions), so every round is written out to keep plans flat.
        previous, ranks = ranks, rounds.bucketed(new, "vertex", f"ranks{i % 2}")
        if i % check_every == 0 or i == max_rounds:
            delta = (
                ranks.join(previous.select("vertex", F.col("score").alias("_old")), "vertex")
                .agg(F.max(F.abs(F.col("score") - F.col("_old"))))
                .first()[0]
            )
            if delta is None or delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds; raise max_rounds or tol")
    return names.select("vertex", "id").join(ranks.select(F.col("vertex").alias("id"), "score"), "id").select("vertex", "score")
