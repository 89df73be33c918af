"""Keyed stream state that ends by publish time.

A topic's publish times only move forward, whatever clocks the senders have.  The
watermark therefore follows publish times, and timers compare them with what the
records say.

State is kept per part of a key, not per key: a part holds many keys in one row, so
a batch calls Python once per part, and a key that is very common fills one entry.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pigeon.functions.sendtime import BUCKET_SECONDS, bucket_start
from pigeon.functions.text import words


def _count_until_closed(key, frames, state):
    """Add up a bucket's words; give them out once publish times have passed its end."""
    bucket, spam, _ = key
    closes = (int(bucket) + BUCKET_SECONDS) * 1000
    open_still = closes > state.getCurrentWatermarkMs() and not state.hasTimedOut
    counts = Counter(dict(zip(*state.get))) if state.exists else Counter()
    if open_still:
        for frame in frames:
            counts.update(frame["word"].value_counts().to_dict())
        state.update((list(counts), [int(n) for n in counts.values()]))
        state.setTimeoutTimestamp(closes)
    elif state.exists:
        # Words that come now are too late; what is there is final.
        state.remove()
        yield pd.DataFrame({"word": list(counts), "spam": spam, "bucket": bucket, "frequency": list(counts.values())})


def final_word_counts(messages: DataFrame, delay: str = "10 minutes", parts: int = 4) -> DataFrame:
    """One final row (word, spam, sms_timestamp, frequency) per word of each five-minute bucket.

    ``messages`` is a stream with its publish time in ``timestamp``.  A bucket is closed once
    publish times are ``delay`` past its end; words of messages published later are
    left out.  A message dated ahead counts in the bucket that it names, which closes
    when that time has come; it takes no delay from any other message.
    """
    occurrences = messages.select(
        "timestamp",
        F.unix_seconds(bucket_start("sms_timestamp")).alias("bucket"),
        F.col("is_spam").alias("spam"),
        F.explode(words("content")).alias("word"),
    )
    counted = (
        occurrences.withWatermark("timestamp", delay)
        .withColumn("part", F.pmod(F.xxhash64("word"), F.lit(parts)))
        .groupBy("bucket", "spam", "part")
        .applyInPandasWithState(
            _count_until_closed,
            "word string, spam boolean, bucket long, frequency int",
            "words array<string>, counts array<long>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return counted.select("word", "spam", F.timestamp_seconds("bucket").alias("sms_timestamp"), "frequency")


def _first_of_each(delay: int):
    """Let a value pass unless it was published at most ``delay`` microseconds before."""

    def run(key, frames, state):
        seen = dict(zip(*state.get)) if state.exists else {}
        rows = [f for f in frames if len(f)] if not state.hasTimedOut else []
        if rows:
            rows = pd.concat(rows).sort_values(["micros", "partition", "offset"], kind="stable")
            passed = []
            for topic, value, micros in zip(rows["topic"], rows["value"], rows["micros"].tolist()):
                if value is None:
                    passed.append(True)
                    continue
                name = hashlib.sha256(topic.encode() + b"\0" + value).digest()
                passed.append(name not in seen or micros - seen[name] > delay)
                seen[name] = max(micros, seen.get(name, micros))
            yield rows.drop(columns="part")[passed]
        # A value can be dropped once every record to come is more than the delay behind it.
        now = state.getCurrentWatermarkMs() * 1000
        seen = {name: micros for name, micros in seen.items() if micros + delay >= now}
        if seen:
            state.update((list(seen), list(seen.values())))
            state.setTimeoutTimestamp(max(now, max(seen.values()) + delay) // 1000 + 1)
        elif state.exists:
            state.remove()

    return run


def without_retries(records: DataFrame, delay: int = 900, parts: int = 64, disorder: str = "0 seconds") -> DataFrame:
    """Topic records without those that repeat a value within ``delay`` seconds.

    A record is a retry if one with the same topic and the same bytes was published at
    most ``delay`` seconds before it, itself a retry or not; so a chain of retries
    leaves its first record.  A NULL value equals none.  Records count in the order of
    publish time, partition and offset.  A batch may hold them in any order, but no batch
    may bring records published more than ``disorder`` before those of an earlier one,
    or a retry of theirs can pass.
    """
    spread = F.when(F.col("value").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("topic", "value"))
    kept = (
        records.select("topic", "partition", "offset", "timestamp", "value", F.unix_micros("timestamp").alias("micros"))
        .withWatermark("timestamp", disorder)
        .withColumn("part", F.pmod(spread, F.lit(parts)))
        .groupBy("part")
        .applyInPandasWithState(
            _first_of_each(delay * 1_000_000),
            "topic string, partition int, offset long, timestamp timestamp, value binary, micros long",
            "names array<binary>, published array<long>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return kept.select("topic", "partition", "offset", F.timestamp_micros("micros").alias("timestamp"), "value")


def _joined(frames: list[pd.DataFrame]) -> pd.DataFrame:
    """The frames' rows, with whole numbers for times."""
    return pd.concat([f for f in frames if len(f)] or frames[:1], ignore_index=True).astype({"micros": "int64"})


def _alert_when_overdue(delay: int):
    """Give out waiting records once no match can come any more; times are in microseconds."""
    waits = ["message", "micros", "partition", "offset", "sender", "recipient", "sms_timestamp"]

    def run(key, frames, state):
        now = state.getCurrentWatermarkMs() * 1000
        columns = state.get if state.exists else [[] for _ in range(len(waits) + 2)]
        # Records without a message have only told the time.
        rows = [] if state.hasTimedOut else [f[f["message"].notna()] for f in frames]
        waiting = _joined([pd.DataFrame(dict(zip(waits, columns))), *[f.loc[f["raw"], waits] for f in rows]])
        done = _joined([pd.DataFrame(dict(zip(waits, columns[len(waits) :]))), *[f.loc[~f["raw"], waits[:2]] for f in rows]])
        if len(waiting) and len(done):
            matched = pd.merge_asof(
                waiting.sort_values("micros"), done.sort_values("micros").assign(matched=True),
                on="micros", by="message", direction="forward", tolerance=delay,
            )
            waiting = matched[matched["matched"].isna()][waits]
        overdue = waiting["micros"] + delay < now
        if overdue.any():
            yield waiting.loc[overdue, waits[1:]]
        waiting = waiting[~overdue]
        # A record still to come can only match what is published after it.
        done = done[done["micros"] >= now].drop_duplicates()
        if len(waiting) or len(done):
            state.update(tuple(frame[c].tolist() for frame, names in ((waiting, waits), (done, waits[:2])) for c in names))
            ends = waiting["micros"].min() + delay if len(waiting) else done["micros"].max()
            state.setTimeoutTimestamp(int(ends) // 1000 + 1)
        elif state.exists:
            state.remove()

    return run


def overdue_messages(
    raw: DataFrame, enriched: DataFrame, delay: int = 600, parts: int = 64, disorder: str = "0 seconds"
) -> DataFrame:
    """Raw messages without an equal enriched message published within ``delay`` seconds after them.

    Both are streams with their publish time in ``timestamp`` and the columns of a
    message, and a NULL ``sender`` in rows that hold none; ``raw`` also has ``partition``
    and ``offset``.  Both topics share one clock, the latest publish time on either, so
    alerts come even if the enrichment publishes nothing at all.  No batch may bring
    records published more than ``disorder`` before those of an earlier one: set it to
    how far one topic can be read behind the other.
    """
    text = F.to_json(F.struct("sender", "recipient", F.unix_micros("sms_timestamp").alias("time"), "country", "content"))
    message = F.when(F.col("sender").isNotNull(), F.sha2(text, 256)).alias("message")
    shared = [message, "timestamp", F.unix_micros("timestamp").alias("micros")]
    # Whole numbers are never NULL: pandas would make them fractions.
    sent = raw.select(
        F.lit(True).alias("raw"), *shared, "partition", "offset", "sender", "recipient",
        F.coalesce(F.unix_micros("sms_timestamp"), F.lit(0)).alias("sms_timestamp"),
    )
    unused = [F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.lit(0).cast("long").alias("sms_timestamp")]
    both = sent.unionByName(enriched.select(F.lit(False).alias("raw"), *shared, *unused), allowMissingColumns=True)
    overdue = (
        both.withWatermark("timestamp", disorder)
        .withColumn("part", F.pmod(F.xxhash64("message"), F.lit(parts)))
        .groupBy("part")
        .applyInPandasWithState(
            _alert_when_overdue(delay * 1_000_000),
            "micros long, partition int, offset long, sender string, recipient string, sms_timestamp long",
            "message array<string>, micros array<long>, partition array<int>, offset array<long>, sender array<string>, "
            "recipient array<string>, sms_timestamp array<long>, done array<string>, published array<long>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return overdue.select(
        "partition", "offset", F.timestamp_micros("micros").alias("published_at"), "sender", "recipient",
        F.timestamp_micros("sms_timestamp").alias("sms_timestamp"),
    )
