"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles overlap by at least
three quarters.  The join runs in four steps:

1. Every text becomes its sorted set of shingle hashes.  Texts with equal sets
   collapse to one representative, so exact copies are never paired.
2. The 64 smallest hashes of a set are its sketch.  Two linked sets share at
   least 25 of them; by the prefix rule they then share one of the sketch's
   rarest hashes.  Documents that share such a hash fall into one candidate
   cluster.  Texts with only some common passages share too few hashes to count,
   so they don't chain clusters together.  For sets larger than the sketch the rule
   can miss a link with a chance below one in a billion, at the lowest similarity.
3. Each cluster is laid out in tiles by set size, so only sets of compatible
   sizes meet, and a tile never holds more than a fixed amount of hashes.
4. In a tile, bitmap signatures bound the overlap of two sets from above; pairs
   that could reach the threshold are settled by intersecting the sorted sets.
   A tile reports the links of a spanning forest, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize
from pigeon.llm.components import components
from pigeon.llm.words import shingle_sets, slices
from pigeon.operators.lookups import small_side

SKETCH = 64
# Linked sets share this many sketch hashes, or three quarters of a smaller sketch.
SHARED = 25
# A document weighs its shingles plus this in a tile, which bounds their number.
DOCUMENT_WEIGHT = 512
TILE_WEIGHT = 4_000_000
BITMAP_BITS = 1024


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketches(size: int):
    def run(batches):
        for batch in chain.from_iterable(slices(whole, 1) for whole in batches):
            sets = list(shingle_sets(batch.column(1), size))
            yield pa.record_batch(
                {
                    "id": batch.column(0),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                    "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                }
            )

    return run


def _tiled_sets(size: int):
    """Emit each wanted document's set once per tile that it belongs to."""

    def run(batches):
        for batch in chain.from_iterable(slices(whole, 1) for whole in batches):
            rows = []
            ids, digests, tiles = (batch.column(i).to_pylist() for i in (0, 2, 3))
            for i, digest, places, hashes in zip(ids, digests, tiles, shingle_sets(batch.column(1), size)):
                if _digest(hashes) == digest:
                    rows += [(place, i, hashes.tobytes()) for place in places]
            tile, doc, hashes = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                {
                    "tile": pa.array(tile, pa.string()),
                    "id": pa.array(doc, pa.int64()),
                    "hashes": pa.array(hashes, pa.binary()),
                }
            )

    return run


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_BITS, bool)
    bits[hashes & np.uint64(BITMAP_BITS - 1)] = True
    return np.packbits(bits).view(np.uint64)


def linked_groups(ids: list[int], sets: list[np.ndarray], percent: int = 75) -> list[tuple[int, int]]:
    """Group sets by links of at least ``percent`` similarity.

    Returns (id, smallest id of its group) for every other member of a group.
    The search walks each group from member to member and compares a set only
    with those not yet reached, so a group of copies costs one pass.
    """
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    maps = np.array([_bitmap(s) for s in sets])
    left = np.arange(len(sets))
    out = []
    while len(left):
        group, reached = [int(left[0])], 0
        left = left[1:]
        while reached < len(group) and len(left):
            at = group[reached]
            reached += 1
            n = int(sizes[at])
            near = left[np.searchsorted(sizes[left], -(-percent * n // 100)) : np.searchsorted(sizes[left], 100 * n // percent, "right")]
            if not len(near):
                continue
            differ = np.bitwise_count(maps[near] ^ maps[at]).sum(axis=1, dtype=np.int64)
            both = sizes[near] + n
            near = near[(100 + percent) * ((both - differ) // 2) >= percent * both]
            hit = []
            for other in near.tolist():
                common = n + len(sets[other]) - len(np.union1d(sets[at], sets[other]))
                if (100 + percent) * common >= percent * (n + len(sets[other])):
                    hit.append(other)
            if hit:
                group += hit
                left = np.setdiff1d(left, hit, assume_unique=True)
        if len(group) > 1:
            members = [ids[order[i]] for i in group]
            first = min(members)
            out += [(i, first) for i in members if i != first]
    return out


def _settled(percent: int):
    """Link the sets of each tile; a tile's rows arrive one after another.

    ``whole`` tells links from a tile that holds its whole cluster.
    """

    def links(tile, ids, sets):
        found = linked_groups(ids, [np.frombuffer(s, np.uint64) for s in sets], percent)
        a, b = zip(*found) if found else ((), ())
        whole = pa.array(["/" not in tile] * len(a), pa.bool_())
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "whole": whole})

    def run(batches):
        tile, ids, sets = None, [], []
        for batch in chain.from_iterable(slices(whole, 2) for whole in batches):
            for place, i, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                if place != tile:
                    if len(ids) > 1:
                        yield links(tile, ids, sets)
                    tile, ids, sets = place, [], []
                ids.append(i)
                sets.append(hashes)
        if len(ids) > 1:
            yield links(tile, ids, sets)

    return run


def _candidate_edges(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Star edges between representatives that share one of their rare sketch hashes."""
    postings = sets.select("id", F.size("sketch").alias("len"), F.explode("sketch").alias("hash"))
    shared = postings.groupBy("hash").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    met = postings.join(shared, "hash").groupBy("id", "len").agg(
        F.sort_array(F.collect_list(F.struct("docs", "hash"))).alias("met")
    )
    # The rarest hashes of the sketch, all but SHARED - 1; those in one set only come first.
    room = F.size("met") - F.least(F.ceil(F.col("len") * 3 / 4), F.lit(SHARED)) + 1
    rare, _ = materialize(
        spark, met.where(room > 0).select("id", F.explode(F.slice("met.hash", 1, room.cast("int"))).alias("hash")), "rare-hashes"
    )
    pivots = rare.groupBy("hash").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("docs")).where("docs > 1")
    return rare.join(pivots, "hash").select(F.col("id").alias("a"), "b")


def _tiles(clusters: DataFrame, percent: int) -> DataFrame:
    """Place the members (id, digest, n, cluster) of each cluster in tiles.

    A cluster that fits is one tile, named like it.  A larger one is cut into bands of set
    sizes so that linked sets lie in the same or the next band; a tile covers
    two neighbouring bands, and one that is still too large is split into parts
    that meet pairwise.
    """
    weight = F.sum(F.col("n") + DOCUMENT_WEIGHT)
    whole = clusters.groupBy("cluster").agg(weight.alias("whole"))
    band = F.floor(F.log(F.col("n")) / math.log(100 / percent) + 1e-9)
    banded = clusters.join(whole, "cluster").withColumn(
        "band", F.explode(F.when(F.col("whole") <= TILE_WEIGHT, F.array(F.lit(0).cast("long"))).otherwise(F.array(band, band - 1)))
    )
    parts = banded.groupBy("cluster", "band").agg(F.ceil(weight / TILE_WEIGHT).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    return (
        banded.join(parts, ["cluster", "band"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn(
            "tile",
            F.when(F.col("whole") <= TILE_WEIGHT, F.col("cluster").cast("string")).otherwise(
                F.concat_ws("/", "cluster", "band", F.least("own", "other"), F.greatest("own", "other"))
            ),
        )
        .groupBy("id", "digest")
        .agg(F.collect_list("tile").alias("tiles"))
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """Return (id, n_shingles, component_id) per row of ``docs``.

    ``component_id`` is the smallest id that a row reaches through links.  A
    null, empty or blank text has no shingles and links with nothing; rows with
    a null id are counted but can't be named, so a group of only such rows has a
    null component.  Repeated rows come back repeated.  Other columns of
    ``docs`` are ignored.
    """
    if percent < 75:
        raise ValueError("the sketches find links of 75 percent or more")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches, _ = materialize(
        spark, docs.mapInArrow(_sketches(size), "id long, n long, digest binary, sketch array<long>"), "shingle-sketches"
    )
    sets = sketches.where("n > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    clusters = components(spark, _candidate_edges(spark, sets))
    members = clusters.unionByName(clusters.select(F.col("component").alias("vertex"), "component").distinct())
    members = members.join(sets.select("id", "digest", "n"), F.col("vertex") == F.col("id")).select(
        "id", "digest", "n", F.col("component").alias("cluster")
    )
    tiles, _ = materialize(spark, _tiles(members, percent), "shingle-tiles")
    tiles = tiles.withColumnRenamed("id", "wanted")
    links, _ = materialize(
        spark,
        docs.join(small_side(tiles), F.col("id") == F.col("wanted"))
        .select("id", "text", "digest", "tiles")
        .mapInArrow(_tiled_sets(size), "tile string, id long, hashes binary")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_settled(percent), "a long, b long, whole boolean"),
        "shingle-links",
    )
    # Links of a whole cluster already lead to the smallest id; only those of cut ones are still to be joined.
    linked = links.where("whole").select(F.col("a").alias("vertex"), F.col("b").alias("component")).distinct()
    linked = linked.unionByName(components(spark, links.where("not whole")))
    named = (
        sets.select("digest", "id")
        .join(linked, F.col("id") == F.col("vertex"), "left")
        .select(F.col("digest").alias("same"), F.coalesce("component", "id").alias("component_id"))
    )
    return sketches.join(named, F.col("digest") == F.col("same"), "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def one_per_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays.

    Of rows that repeat an id one stays.  Rows with a null id, which can't be told
    apart by id, stay too.
    """
    groups = near_duplicates(spark, docs).where("id is not null")
    groups, _ = materialize(spark, groups.groupBy("id").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("rows")), "groups")
    dropped = small_side(groups.where("first < id").select("id"))
    repeated = small_side(groups.where("first = id and rows > 1").select("id"))
    kept = docs.join(dropped, docs["doc_id"] == dropped["id"], "left_anti")
    again = kept["doc_id"] == repeated["id"]
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the near-duplicate documents of the stored corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(spark, docs).withColumnRenamed("id", "doc_id")
