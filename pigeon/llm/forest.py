"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors by random directions again and again until its leaves
are small.  Vectors close to a split go to both sides, so few near pairs are parted,
and a pair that one tree parts is most likely together in another.  Vectors are
compared within leaves only, exactly, and linked pairs are joined to components.

* Split points come from a bounded sample.  Where the sample is used up, one split
  point per level serves all nodes, so trees grow as deep as the table needs.
* A leaf that stays too large, because its vectors are alike, is compared in blocks.
* A crowd of near copies would meet pairwise.  The sample shows such crowds; vectors
  within half the linking angle of a crowd's centre are linked to each other without
  a comparison.  They only meet vectors from outside the crowd.
* Two vectors may share several leaves.  Their link counts in the first one only, so
  pairs are never written out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize
from pigeon.llm.components import components
from pigeon.llm.vectors import blocks, dimensions, finite, matrix
from pigeon.operators.lookups import small_side

TREES = 4
LEAF = 512
# Vectors of a leaf that meet in one task; larger leaves are cut into blocks.
BLOCK = 1024
SAMPLE = 16_384
# Sampled vectors that a node needs for a split point of its own.
LEAST_SAMPLED = 16
# A crowd is found by a sampled vector with so many others within half the linking angle.
CROWD, CROWD_SAMPLE = 8, 4096
# Half-width of the overlap at a split, in standard deviations of a barely linked pair's distance.
OVERLAP = 0.5
DEEPEST = 48


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest entry first, so that none overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def crowd_centres(sample: np.ndarray, cosine: float) -> np.ndarray:
    """Centres of crowds, so far apart that members of different crowds never link."""
    sample = sample[:CROWD_SAMPLE]
    near = np.concatenate([(part @ sample.T >= half_angle(cosine)).sum(axis=1) for part in np.array_split(sample, 8)])
    centres = sample[:0]
    for at in np.argsort(-near, kind="stable"):
        if near[at] <= CROWD:
            break
        if not len(centres) or (centres @ sample[at]).max() < 2 * cosine**2 - 1 - 1e-6:
            centres = np.vstack([centres, sample[at]])
    return centres


def half_angle(cosine: float) -> float:
    """Cosine of half the linking angle, rounded up."""
    return math.cos(math.acos(cosine) / 2) + 1e-9


class Forest:
    """Random directions and split points of all trees, fitted to unit vectors."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float, trees: int = TREES, leaf: int = LEAF, seed: int = 1):
        width = sample.shape[1]
        random = np.random.default_rng(seed)
        self.overlap = OVERLAP * math.sqrt((2 - 2 * cosine) / width)
        self.trees = [self._grow(sample, rows / max(1, len(sample)), leaf, random) for _ in range(trees)]

    def _grow(self, sample, weight, leaf, random):
        """Directions per level, split points by node (NaN: a leaf), and by level below those."""
        directions = random.normal(size=(sample.shape[1], DEEPEST))
        directions /= np.linalg.norm(directions, axis=0)
        where = sample @ directions
        who, node = np.arange(len(sample)), np.ones(len(sample), np.int64)
        splits, common = np.full(2, np.nan), []
        for level in range(DEEPEST):
            names, own, counts = np.unique(node, return_inverse=True, return_counts=True)
            large = counts * weight > leaf
            if not large.any():
                break
            if (counts[large] < LEAST_SAMPLED).any():
                # Even halves, and what overlaps, until the largest node is small enough.
                shrink = math.log(2 / 1.2)
                more = math.ceil(math.log(counts.max() * weight / leaf) / shrink)
                common = [float(np.median(where[:, at])) for at in range(level, min(DEEPEST, level + more))]
                # Nodes on this level without a split point go on, whether the sample knows them or not.
                break
            at = np.full(len(names), np.nan)
            order = np.lexsort((where[who, level], own))
            middle = (np.cumsum(counts) - counts) + counts // 2
            at[large] = where[who[order[middle]], level][large]
            table = np.full(2 << level, np.nan)
            table[: len(splits)] = splits
            table[names] = at
            splits = np.concatenate([table, np.full(2 << level, np.nan)])
            who, node = self._step(who, node, where[who, level], at[own])[:2]
        return directions[:, : level + len(common)], splits[: 1 << level], common

    def _step(self, who, node, place, split):
        """Children of the nodes that have a split point, and what stays in leaves."""
        stays = np.isnan(split)
        left, right = place <= split + self.overlap, place > split - self.overlap
        return (
            np.concatenate([who[left], who[right]]),
            np.concatenate([2 * node[left], 2 * node[right] + 1]),
            who[stays],
            node[stays],
        )

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves of unit vectors as (row, leaf), ordered by row and leaf."""
        rows, found = [], []
        for tree, (directions, splits, common) in enumerate(self.trees):
            where = vectors @ directions
            who, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(directions.shape[1]):
                own = level < directions.shape[1] - len(common)
                split = splits[node] if own else np.full(len(node), common[level - directions.shape[1]])
                who, node, done, leaf = self._step(who, node, where[who, level], split)
                rows.append(done)
                found.append(leaf * TREES_AT_MOST + tree)
            rows.append(who)
            found.append(node * TREES_AT_MOST + tree)
        row, leaf = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


TREES_AT_MOST = 1 << 8


def merged(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``count`` rows reaches over the links (a, b)."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _share_earlier(leaves: np.ndarray, a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether rows a and b of the padded leaf table share a leaf before this one."""
    out = np.zeros(len(a), bool)
    for at in range(0, len(a), 1 << 16):
        one, other = leaves[a[at : at + (1 << 16)]], leaves[b[at : at + (1 << 16)]]
        one = np.where((one >= 0) & (one < leaf), one, -2)
        for column in one.T:
            out[at : at + (1 << 16)] |= (column[:, None] == other).any(axis=1)
    return out


def _compared(width: int, cosine: float, firsts: dict[int, int]):
    """Compare the vectors of one tile; report links counted here and the groups they form."""

    def run(key, table):
        leaf, low, high = (k.as_py() for k in key)
        table = table.combine_chunks()
        ids, own, crowd = (table[c].to_numpy() for c in ("id", "own", "crowd"))
        units = unit_rows(matrix(table["vector"].combine_chunks(), width))
        leaves = table["leaves"].combine_chunks()
        padded = np.full((len(ids), int(leaves.value_lengths().to_numpy().max())), -1, np.int64)
        sizes = leaves.value_lengths().to_numpy()
        padded[np.arange(padded.shape[1])[None, :] < sizes[:, None]] = leaves.flatten().to_numpy()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        a, b = np.nonzero(units[left] @ units[right].T >= cosine)
        a, b = left[a], right[b]
        fresh = ((a < b) | (low != high)) & ((crowd[a] < 0) | (crowd[a] != crowd[b]))
        a, b = a[fresh], b[fresh]
        first = ~_share_earlier(padded, a, b, leaf)
        links = np.bincount(a[first], minlength=len(ids)) + np.bincount(b[first], minlength=len(ids))
        node = np.where(crowd < 0, ids, np.array([firsts.get(c, 0) for c in crowd.tolist()], np.int64))
        group = merged(len(ids), a, b)
        met = np.unique(np.concatenate([a, b]))
        return pa.table({"id": ids[met], "links": links[met], "a": node[met], "b": node[group[met]]})

    return run


def link_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    cosine: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = TREES,
    leaf: int = LEAF,
    sample: int = SAMPLE,
    block: int = BLOCK,
) -> DataFrame:
    """Return (id, n_links, component_id) per vector; vectors link from ``cosine`` on.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id within reach.  Vectors that are null, zero or hold null or non-finite
    components link with nothing.  Shorter vectors count as ending in zeros.  Rows
    without an id are left out; of rows that share an id, the one with the smallest
    usable vector stands for all.
    """
    if not 0.5 <= cosine < 1:
        raise ValueError("the linking cosine must be at least 0.5 and below 1")
    usable = finite(vector_col) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.when(usable, F.col(vector_col))).alias("vector")
    )
    rows, _ = materialize(spark, rows, "forest-vectors")
    known = rows.where(F.col("vector").isNotNull())
    count, width = known.count(), dimensions(known, "vector")
    chosen = known.where(F.pmod(F.xxhash64(F.lit(trees), "id"), F.lit(1 << 30)) < math.ceil(sample / max(1, count) * (1 << 30)))
    drawn = chosen.limit(2 * sample).toArrow().sort_by("id")["vector"].combine_chunks()
    if not len(drawn):
        drawn = known.limit(sample).toArrow().sort_by("id")["vector"].combine_chunks()
    if not len(drawn):
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    drawn = unit_rows(matrix(drawn, width))
    centres, edge = crowd_centres(drawn, cosine), half_angle(cosine)
    alone = drawn[(drawn @ centres.T).max(axis=1, initial=-1) < edge]
    forest = Forest(alone if len(alone) else drawn, count, cosine, trees, leaf)

    def placed(batches):
        for part in blocks(batches, width):
            units = unit_rows(matrix(part.column(1), width))
            crowd = np.full(len(units), -1, np.int32)
            if len(centres):
                near = units @ centres.T
                crowd = np.where(near.max(axis=1) >= edge, near.argmax(axis=1), -1).astype(np.int32)
            row, found = forest.leaves(units)
            bounds = np.searchsorted(row, np.arange(len(units) + 1)).astype(np.int32)
            yield pa.record_batch(
                {"id": part.column(0), "vector": part.column(1), "crowd": crowd, "leaves": pa.ListArray.from_arrays(bounds, found)}
            )

    kind = known.schema["vector"].dataType.simpleString()
    table, _ = materialize(spark, known.mapInArrow(placed, f"id long, vector {kind}, crowd int, leaves array<long>"), "forest-leaves")
    # At most one crowd per few sampled vectors.
    crowds = table.where("crowd >= 0").groupBy("crowd").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members"))
    firsts = {r["crowd"]: r["first"] for r in crowds.collect()}

    sizes = table.select(F.explode("leaves").alias("leaf"), "crowd").groupBy("leaf").agg(
        F.count_if(F.col("crowd") < 0).alias("others"), F.count_if(F.col("crowd") >= 0).alias("crowded")
    )
    large = small_side(
        sizes.where((F.col("others") > block) | (F.col("crowded") > block)).select(
            F.col("leaf").alias("cut"), F.ceil(F.col("others") / block).alias("n"), F.ceil(F.col("crowded") / block).alias("c")
        )
    )
    # Blocks 0 to n - 1 hold the other vectors, the next c blocks the crowds.
    inside = table.withColumn("leaf", F.explode("leaves")).join(large, F.col("leaf") == F.col("cut"), "left")
    n, c = F.coalesce("n", F.lit(1)), F.coalesce("c", F.lit(0))
    own = F.when(F.col("crowd") < 0, F.pmod(F.xxhash64("id"), n)).when(c > 0, n + F.pmod(F.xxhash64("id"), c)).otherwise(0)
    partners = F.sequence(F.lit(0).cast("long"), F.when(F.col("crowd") < 0, n + c).otherwise(n) - 1)
    tiles = (
        inside.where(n > 0)
        .select("id", "vector", "crowd", "leaves", "leaf", own.alias("own"), F.explode(partners).alias("partner"))
        .withColumns({"low": F.least("own", "partner"), "high": F.greatest("own", "partner")})
        .drop("partner")
    )
    links, _ = materialize(
        spark,
        tiles.groupBy("leaf", "low", "high").applyInArrow(_compared(width, cosine, firsts), "id long, links long, a long, b long"),
        "forest-links",
    )
    joined = components(spark, links.select("a", "b"))
    found = links.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    reached = crowds.join(joined, F.col("first") == F.col("vertex"), "left").select(
        F.col("crowd").alias("of"), F.coalesce("component", "first").alias("crowd_component"), "members"
    )
    # The crowds' components come from a small table, so that no key is hot.
    return (
        rows.select("id")
        .join(table.select(F.col("id").alias("known"), "crowd"), F.col("id") == F.col("known"), "left")
        .join(found, F.col("id") == F.col("linked"), "left")
        .join(joined, F.col("id") == F.col("vertex"), "left")
        .join(F.broadcast(reached), F.col("crowd") == F.col("of"), "left")
        .select(
            "id",
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("members") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("crowd_component", "component", "id").alias("component_id"),
        )
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate stored embeddings, and the one of each that stays."""
    found = link_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
