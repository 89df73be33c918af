"""Document fingerprints from Lempel-Ziv phrases.

A text is read as symbols of up to four bytes, cut from its words, and parsed into
the phrases of a growing dictionary: each phrase is the shortest run of symbols not
seen as a phrase before.  Texts that would compress well together share many
phrases.  The fingerprint keeps the smallest hashes of the phrase set, and the
overlap of two fingerprints estimates that of the sets.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.llm.words import Words, mix

HASHES = 128


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of every text, and where each text's symbols begin."""
    words = Words(texts, fold=None)
    counts = (words.ends - words.starts + 3) // 4
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(words.starts, counts) + 4 * at
    left = np.repeat(words.ends, counts) - at
    data = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    value = data[at]
    for i in (1, 2, 3):
        value |= np.where(left > i, data[at + i], 0).astype(np.uint32) << np.uint32(8 * i)
    return value, np.concatenate([[0], np.cumsum(counts)])[words.rows]


def phrases(text: list[int]) -> set[int]:
    """Hashes of the phrases of a text given as symbols.

    A phrase's hash is that of the phrase it extends and its last symbol.
    """
    seen: set[int] = set()
    add, phrase = seen.add, 0
    for symbol in text:
        longer = hash((phrase, symbol))
        if longer in seen:
            phrase = longer
        else:
            add(longer)
            phrase = 0
    return seen


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest hashes of each text's phrases, ascending."""
    values, bounds = symbols(pa.array(texts, pa.large_string()))
    values, bounds, out = values.tolist(), bounds.tolist(), []
    for at, to in zip(bounds[:-1], bounds[1:]):
        found = phrases(values[at:to])
        hashes = (mix(np.fromiter(found, np.int64, len(found)).view(np.uint64)) >> np.uint64(32)).astype(np.uint32)
        if len(hashes) > 2 * HASHES:
            hashes = np.partition(hashes, 2 * HASHES)[: 2 * HASHES]
        out.append(np.unique(hashes)[:HASHES])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases; 1 for two empty fingerprints."""
    both = np.sort(np.concatenate([a, b]))
    again = both[1:] == both[:-1]
    first = np.concatenate([[True], ~again])[: len(both)]
    size = min(HASHES, int(first.sum()))
    if not size:
        return 1.0
    return float(again[both[1:] <= both[first][size - 1]].sum() / size)


def encoded(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def _slot(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` (ascending) at or below the key, searched in two levels."""
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    if not groups:
        return F.lit(0)
    above = F.size(F.filter(F.lit([g[0] for g in groups]), lambda b: b <= key))
    group = F.element_at(F.array(*[F.lit(g) for g in groups]), F.greatest(above, F.lit(1)))
    return F.when(above == 0, 0).otherwise((above - 1) * width + F.size(F.filter(group, lambda b: b <= key)))


def with_following(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Lay out (id, text) in id order so that each row's successor is at hand.

    Returns (slot, borrowed, id, text), partitioned by slot and sorted.
    A slot covers a range of ids; its last row, marked as
    borrowed, is the first document after it, and the last slot borrows the very
    first document.  Texts move once.
    """
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("key", F.coalesce("id", F.lit(-(2**63))))
    shares = [i / slots for i in range(1, slots)] or [0.5]
    bounds = keyed.agg(F.percentile_approx("key", shares, 100 * slots).alias("b")).first()["b"] or []
    keyed = keyed.withColumn("slot", _slot(F.col("key"), sorted(set(bounds))))
    firsts = sorted(tuple(r) for r in keyed.groupBy("slot").agg(F.min("key")).collect())
    lent = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    lent = F.broadcast(spark.createDataFrame(lent, "first long, lender int"))
    own = keyed.join(lent, F.col("key") == F.col("first"), "left").withColumn(
        "places",
        F.when(F.col("lender").isNull(), F.array(F.struct("slot", F.lit(False).alias("borrowed")))).otherwise(
            F.array(F.struct("slot", F.lit(False).alias("borrowed")), F.struct(F.col("lender").alias("slot"), F.lit(True).alias("borrowed")))
        ),
    )
    placed = own.select(F.explode("places").alias("p"), "id", "text").select("p.slot", "p.borrowed", "id", "text")
    return placed.repartitionById(slots, F.col("slot").cast("int")).sortWithinPartitions("slot", "borrowed", "id", F.xxhash64("text"))


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(rows: list[tuple[int, str]], follows: list[bool]) -> pa.RecordBatch:
    """Compare each row with the one after it, where that one follows it."""
    pairs = [i for i in range(len(rows) - 1) if follows[i + 1]]
    edits = []
    for i in pairs:
        text = rows[i][1]
        half = len(text) // 2
        edits.append(text[: len(text) - half] + rows[i + 1][1][:half])
    marks = fingerprints([text for _, text in rows] + edits)
    out = []
    for i, edited, mark in zip(pairs, edits, marks[len(rows) :]):
        sha = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
        near = likeness(marks[i], mark), likeness(marks[i], marks[i + 1])
        out.append((rows[i][0], len(rows[i][1]), sha, encoded(marks[i]), encoded(mark), *near))
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    columns = zip(*out) if out else [()] * 7
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in RESULT.split(", ")])


def _compared(batches):
    """Compare neighbouring rows as they stream by, about a million characters at a time."""
    slot, ended, rows, follows, size = None, False, [], [], 0
    for batch in batches:
        for at, borrowed, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            if at == slot and ended:
                continue
            rows.append((doc, text or ""))
            follows.append(at == slot)
            slot, ended, size = at, borrowed, size + len(rows[-1][1])
            if size > 1 << 20:
                yield _compare(rows, follows)
                rows, follows, size = rows[-1:], [False], 0
    yield _compare(rows, follows)


def compare_with_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` and an edited version of it.

    The edit replaces the second half of the text by the beginning of the next
    document in id order (after the last comes the first).  A null text counts as
    empty.  Rows with a null id come first; rows with the same id follow one
    another in an order fixed by their texts.
    """
    rows = with_following(spark, docs.select(F.col("doc_id").cast("long").alias("id"), "text"))
    return rows.mapInArrow(_compared, RESULT)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint the stored corpus and measure how edits move a fingerprint."""
    return compare_with_edits(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
