"""Word combinations that tell marked messages from others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize
from pigeon.functions.text import words

# Combinations held in a task's memory at once.
BLOCK = 500_000
# Up to so many possible keys, sets are found in a table with a place for each key.
TABLE = 16_000_000


def telling_word_sets(
    spark: SparkSession, messages: DataFrame, marked: str, min_share: float, min_precision: float, most_words: int = 3
) -> DataFrame:
    """The smallest sets of words that many marked messages hold and few others.

    A set qualifies if at least ``min_share`` of all marked messages hold it and at least
    ``min_precision`` of the messages that hold it are marked; sets containing a smaller
    qualifying one are left out.  Returns (words, messages, marked_messages, share,
    precision), the words sorted.

    Sets grow a word at a time.  A set is only common if all its parts are, so each
    round extends the common sets of the round before and looks up the parts.  These are
    few at any data size: messages of n words can share at most n / ``min_share`` common
    words, so every task gets them all.  It counts the sets in its messages as numbers and
    passes on one row a set.  Equal messages are counted together first, which takes in
    campaigns however large.
    """
    counts = [F.sum("messages").alias("messages"), F.sum("marked_messages").alias("marked_messages")]
    held, _ = materialize(
        spark,
        messages.groupBy(F.sort_array(F.array_distinct(words("content"))).alias("held")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(marked).alias("marked_messages")
        ),
        "held-words",
    )
    total = held.agg(F.sum("marked_messages")).first()[0] or 1
    single = held.select(F.explode("held").alias("word"), "messages", "marked_messages")
    found, telling, levels = single.groupBy("word").agg(*counts).withColumn("words", F.array("word")), None, []
    for size in range(1, most_words + 1):
        rated = found.select(
            "words", "messages", "marked_messages", (F.col("marked_messages") / total).alias("share"),
            (F.col("marked_messages") / F.col("messages")).alias("precision"),
        )
        common, _ = materialize(spark, rated.where(F.col("share") >= min_share), f"common-sets-of-{size}")
        chosen = common.where(F.col("precision") >= min_precision)
        telling = chosen if telling is None else telling.unionByName(chosen)
        if size < most_words:
            rest = common.where(F.col("precision") < min_precision).select("words")
            levels.append(sorted(tuple(r["words"]) for r in rest.collect()))
            longer = _longer_sets(levels[-1])
            found = held.mapInArrow(
                _set_counter([*levels, longer]), "words array<string>, messages bigint, marked_messages bigint"
            ).groupBy("words").agg(*counts)
    return telling


def _longer_sets(common: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Sets of one word more whose parts are all in ``common``, sorted."""
    known, last = set(common), {}
    for s in common:
        last.setdefault(s[:-1], []).append(s[-1])
    longer = ((*s, w) for s in common for w in last[s[:-1]] if w > s[-1])
    return sorted(s for s in longer if all(s[:i] + s[i + 1:] in known for i in range(len(s) - 2)))


def _set_counter(levels: list[list[tuple[str, ...]]]):
    """Count the sets of the last level in messages; each level extends sets of the one before.

    A set is known by its place in its level, and found by the place of the set without
    its last word and that word's number.
    """
    vocabulary = [w for (w,) in levels[0]]
    number = {w: i for i, w in enumerate(vocabulary)}
    keys = []
    for shorter, level in zip(levels, levels[1:]):
        place = {s: i for i, s in enumerate(shorter)}
        keys.append(np.array([place[s[:-1]] * len(vocabulary) + number[s[-1]] for s in level], "int64"))

    def count(batches):
        finders = [_finder(k, len(shorter) * len(vocabulary)) for k, shorter in zip(keys, levels)]
        sums = np.zeros((2, len(levels[-1])), "int64")
        for batch in batches if len(levels[-1]) else ():
            held = batch.column("held")
            row = pc.list_parent_indices(held).to_numpy()
            word = pc.fill_null(pc.index_in(pc.list_flatten(held), pa.array(vocabulary, pa.string())), -1).to_numpy()
            row, word = row[word >= 0], word[word >= 0].astype("int64")
            end = np.searchsorted(row, row, "right")
            weights = [batch.column(c).to_numpy() for c in ("messages", "marked_messages")]
            for places, at in _found_sets(word, np.arange(len(word)), word, end, len(vocabulary), finders):
                for s, w in zip(sums, weights):
                    s += np.bincount(places, w[row[at]], len(s)).astype("int64")
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array([levels[-1][i] for i in some], pa.list_(pa.string())), *(pa.array(s[some]) for s in sums)],
            ["words", "messages", "marked_messages"],
        )

    return count


def _finder(keys, possible):
    """A function from keys to their places in the sorted ``keys``, -1 for others."""
    if possible <= TABLE:
        table = np.full(possible, -1, "int32")
        table[keys] = np.arange(len(keys))
        return table.__getitem__

    def search(wanted):
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[place] == wanted, place, -1)

    return search


def _found_sets(places, at, word, end, width, finders):
    """Extend sets, whose last words stand ``at`` these positions, by each later word of their message.

    Yields the places and last positions of the sets of the last level, in blocks.
    """
    if not finders:
        yield places, at
        return
    later = end[at] - at - 1
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(later) // BLOCK)) + 1):
        n = later[part]
        before = np.repeat(part, n)
        following = at[before] + 1 + np.arange(len(before)) - np.repeat(np.cumsum(n) - n, n)
        key = places[before].astype("int64") * width + word[following]
        place = finders[0](key)
        known = np.flatnonzero(place >= 0)
        yield from _found_sets(place[known], following[known], word, end, width, finders[1:])
