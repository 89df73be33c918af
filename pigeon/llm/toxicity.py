"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its distinct terms: lower-cased words and their
beginnings, which catch the inflected and compound forms of a word.  Each term is
hashed to one of 2**18 features.  The machine adds a weight per term and, for every pair of terms,
the inner product of their factor vectors, so a pair such as an insult next to
the mention of a group can count for more than its parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import materialize
from pigeon.llm.splits import held_out
from pigeon.llm.words import LOWER, NON_WORD, Words, slices, span_hashes

FEATURE_BITS = 18
# Lengths, in bytes, of the word beginnings that count as terms.
PREFIXES = (4, 5, 6, 7, 8)


def term_features(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each row in ascending order, and the row bounds.

    ``known`` marks the features to keep; by default all are kept.
    """
    words = Words(column, gaps=NON_WORD)
    distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends, text = words.starts[first], words.ends[first], LOWER[words.data]
    order = np.argsort(starts)
    row = np.repeat(np.arange(len(column)), np.diff(words.rows)) << FEATURE_BITS
    found = [row | (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)]
    for length in PREFIXES:
        longer = order[(ends - starts)[order] > length]
        feature = np.full(len(distinct), -1)
        hashes = span_hashes(text, starts[longer], starts[longer] + length)
        feature[longer] = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        feature = feature[which]
        found.append((row | feature)[feature >= 0])
    if known is not None:
        found = [x[known[x & ((1 << FEATURE_BITS) - 1)]] for x in found]
    distinct = np.unique(np.concatenate(found))
    return distinct & ((1 << FEATURE_BITS) - 1), np.searchsorted(distinct >> FEATURE_BITS, np.arange(len(column) + 1))


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive bounds; an empty row sums to zero."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0)
    return out


class FactorizationMachine:
    """Second-order factorization machine for sets of features, with log loss."""

    def __init__(self, n_features: int, factors: int = 4, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros(n_features, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.01, (n_features, factors)).astype(np.float32)

    def _parts(self, features, bounds):
        vectors = self.factors[features]
        sums = _row_sums(vectors, bounds)
        pairs = (sums**2 - _row_sums(vectors**2, bounds)).sum(axis=1) / 2
        return vectors, sums, self.bias + _row_sums(self.weights[features], bounds) + pairs

    def known(self) -> np.ndarray:
        """Marks the features that can move a score."""
        return (self.weights != 0) | self.factors.any(axis=1)

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of the positive label per row."""
        margin = self._parts(features, bounds)[2].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, features, bounds, labels, steps: int = 1000, batch: int = 256, rate: float = 0.1, decay: float = 1e-3):
        """Adaptive-gradient steps over shuffled mini-batches, a thousand or so at any size."""
        random = np.random.default_rng(11)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        bias_seen, weight_seen, factor_seen = 1.0, np.full(self.weights.shape, 1e-2, np.float32), np.full(self.factors.shape, 1e-1, np.float32)
        for _ in range(-(-steps * batch // len(labels))):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                lengths = (bounds[1:] - bounds[:-1])[rows]
                ends = np.cumsum(lengths)
                chosen = features[np.arange(ends[-1]) + np.repeat(bounds[rows] - ends + lengths, lengths)]
                vectors, sums, margin = self._parts(chosen, np.concatenate([[0], ends]))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]).astype(np.float32)
                bias_seen += float(error.sum()) ** 2
                self.bias -= rate * float(error.sum()) / np.sqrt(bias_seen)
                by_term = np.repeat(error, lengths)
                touched, where = np.unique(chosen, return_inverse=True)
                slope = np.bincount(where, by_term, len(touched)).astype(np.float32) + decay * len(rows) * self.weights[touched]
                weight_seen[touched] += slope**2
                self.weights[touched] -= rate * slope / np.sqrt(weight_seen[touched])
                pull = by_term[:, None] * (np.repeat(sums, lengths, axis=0) - vectors)
                slope = np.stack([np.bincount(where, pull[:, k], len(touched)) for k in range(pull.shape[1])], axis=1).astype(np.float32)
                slope += 10 * decay * len(rows) * self.factors[touched]
                factor_seen[touched] += slope**2
                self.factors[touched] -= rate / 4 * slope / np.sqrt(factor_seen[touched])
        return self


def _features_of(batches):
    for whole in batches:
        for batch in slices(whole, 0):
            features, bounds = term_features(batch.column(0))
            rows = [features[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"features": pa.array(rows, pa.binary()), "label": batch.column(1)})


def _counted(batches):
    """Rows and positive rows per feature; -1 stands for all rows."""
    counts = np.zeros((2, (1 << FEATURE_BITS) + 1), np.int64)
    for batch in batches:
        for features, label in zip(batch.column(0), batch.column(1).to_pylist()):
            at = np.append(np.frombuffer(features.as_buffer(), np.int32), -1)
            counts[0, at] += 1
            counts[1, at] += label
    seen = np.flatnonzero(counts[0])
    feature = np.where(seen == 1 << FEATURE_BITS, -1, seen)
    yield pa.record_batch({"feature": feature, "rows": counts[0, seen], "positive": counts[1, seen]})


def telling_features(seen: np.ndarray, positive: np.ndarray, rows: int, share: float, min_documents: int = 4) -> np.ndarray:
    """Which features are worth a weight: those in enough rows whose share of positive rows
    is four standard deviations off the average, and those in a twentieth of all rows,
    which may matter only next to others."""
    off = np.abs(positive - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return (seen >= min_documents) & ((off >= 4) | (seen >= rows / 20))


def train(labelled: DataFrame) -> FactorizationMachine:
    """Fit the machine to rows (text, label 0 or 1), which must be bounded in number.

    Features that tell nothing keep a zero weight (see ``telling_features``).  Counts
    per feature show which these are; only the others reach the driver.  Without rows
    nothing is known to be toxic: every document scores zero.
    """
    machine = FactorizationMachine(1 << FEATURE_BITS)
    machine.factors[:] = 0
    rows, _ = materialize(labelled.sparkSession, labelled.mapInArrow(_features_of, "features binary, label int"), "toxicity-features")
    counts = rows.mapInArrow(_counted, "feature long, rows long, positive long").groupBy("feature").agg(F.sum("rows"), F.sum("positive"))
    feature, seen, positive = (c.to_numpy() for c in counts.toArrow().sort_by("feature").columns)
    if not len(feature) or feature[0] >= 0:
        machine.bias = -np.inf
        return machine
    common = feature[1:][telling_features(seen[1:], positive[1:], seen[0], positive[0] / seen[0])]
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[common] = np.arange(len(common))

    def narrowed(batches):
        for batch in batches:
            found = [place[np.frombuffer(x.as_buffer(), np.int32)] for x in batch.column(0)]
            yield pa.record_batch({"features": pa.array([x[x >= 0].tobytes() for x in found], pa.binary()), "label": batch.column(1)})

    kept = rows.mapInArrow(narrowed, "features binary, label int").toArrow()
    sets = [np.frombuffer(x.as_buffer(), np.int32) for x in kept["features"]]
    bounds = np.concatenate([[0], np.cumsum([len(features) for features in sets])])
    small = FactorizationMachine(len(common)).fit(np.concatenate(sets), bounds, kept["label"].to_numpy())
    machine.bias, machine.weights[common], machine.factors[common] = small.bias, small.weights, small.factors
    return machine


def _scored(model):
    def run(batches):
        machine = model.value
        known = machine.known()
        for whole in batches:
            for batch in slices(whole, 1):
                scores = machine.scores(*term_features(batch.column(1), known))
                yield pa.record_batch({"id": batch.column(0), "score": pa.array(scores, pa.float64())})

    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> FactorizationMachine:
    """Train on the labelled documents outside the held-out part.

    At most ``max_rows`` labels, drawn by a hash of the document id, are used:
    the bound keeps training on the driver small at any corpus size.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "label")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    return train(texts.select("text", "label"))


def toxicity_scores(spark: SparkSession, docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3) -> DataFrame:
    """Return (doc_id, held_out, score, predicted) per row of ``docs``.

    A null or empty text has no terms and gets the model's bias as its score.
    Repeated rows come back repeated; a null doc_id is not held out.
    """
    shared = spark.sparkContext.broadcast(model)
    scored = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(_scored(shared), "id long, score double")
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_clean(spark: SparkSession, docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose texts score below ``threshold``, with all their columns.

    A null or empty text is judged by the model's bias, a null id plays no part, and a
    model learned without labels keeps every row.
    """
    shared = spark.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def clean(batches):
        for whole in batches:
            for batch in slices(whole, text):
                scores = shared.value.scores(*term_features(batch.column(text), shared.value.known()))
                yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(clean, docs.schema)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the stored corpus with a model learned from its labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity_scores(spark, docs, model)
