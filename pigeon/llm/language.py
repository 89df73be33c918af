"""Language identification by cross-parsing.

A text is cut greedily into phrases, each the longest run of letters that occurs
somewhere in a language's sample.  Text in the sample's language needs few, long
phrases; other text needs many short ones.  The language with the fewest phrases,
normalised for the lengths of text and sample, wins.

Each sample's substrings are held in a suffix automaton.  Its transitions are packed
into one array, every state's moves filling gaps that others leave, so its size
follows the sample and not the alphabet.  Tasks walk many texts at once, one letter
per step, so the parse runs in numpy however the texts' lengths differ.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeon.llm.splits import held_out
from pigeon.llm.words import slices

UNDETERMINED = "und"
# Long texts are parsed in blocks of this many letters, which run side by side.
BLOCK = 512

# A text is in no known language if every parse needs more phrases per symbol than texts of that
# language may: SLACK times the most that a labelled text needed, and at least USUAL, as short texts
# repeat little (letters of no sample need one phrase each).  Texts of fewer than LEAST_LETTERS
# letters don't show their language.
SLACK, USUAL, LEAST_LETTERS = 1.5, 2 / 3, 8

_GAP, _FOREIGN = 0, 1  # symbols: anything but letters; letters of no sample


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at, last = last, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at < 0:
            continue
        target = moves[at][symbol]
        if longest[target] == longest[at] + 1:
            link[state] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        link.append(link[target])
        longest.append(longest[at] + 1)
        link[target] = link[state] = copy
        while at >= 0 and moves[at].get(symbol) == target:
            moves[at][symbol] = copy
            at = link[at]
    return moves


class PackedMoves:
    """Transitions of an automaton in one array: state s moves on symbol c from slot starts[s] + c.

    A slot belongs to the state named in ``owners``; a state without the move finds another's name there.
    """

    def __init__(self, moves: list[dict[int, int]], alphabet: int):
        sizes = np.array([len(m) for m in moves])
        room, random = 2 * int(sizes.sum()) + 1, np.random.default_rng(1)
        self.starts = np.zeros(len(moves), np.int32)
        owners = np.full(room + 2 * alphabet, -1, np.int32)
        targets = np.zeros(len(owners), np.int32)
        # The largest first: half the slots stay free, so most states fit at one of a few random places.
        for state in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())].tolist():
            symbols = np.fromiter(moves[state], np.int64, sizes[state])
            tried = random.integers(0, room, 64)
            fits = tried[(owners[tried[:, None] + symbols] < 0).all(axis=1)]
            if not len(fits):
                fits = [len(owners) - alphabet]
                owners = np.concatenate([owners, np.full(alphabet, -1, np.int32)])
                targets = np.concatenate([targets, np.zeros(alphabet, np.int32)])
            self.starts[state] = fits[0]
            owners[fits[0] + symbols] = state
            targets[fits[0] + symbols] = list(moves[state].values())
        # States with one move take any free slot that leaves room for every symbol.
        single = np.flatnonzero(sizes == 1)
        slots = alphabet + np.flatnonzero(owners[alphabet : room + alphabet] < 0)[: len(single)]
        self.starts[single] = slots - [c for s in single.tolist() for c in moves[s]]
        owners[slots] = single
        targets[slots] = [t for s in single.tolist() for t in moves[s].values()]
        self.owners, self.targets = owners, targets


class CrossParser:
    """Phrase counts of texts against one sample per language.

    ``known`` holds further texts per language; the most phrases per symbol that one of
    them needs shows how far texts in that language may differ from its sample.
    """

    def __init__(self, samples: dict[str, str], known: dict[str, list[str]] | None = None):
        self.languages = sorted(samples)
        alphabet = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
        self.size = len(alphabet) + 2
        self.symbols = np.where(_letters(), _FOREIGN, _GAP).astype(np.int32)
        for i, letter in enumerate(alphabet, 2):
            for form in (letter, letter.upper()):
                if len(form) == 1:
                    self.symbols[ord(form)] = i
        self.parsers, self.bits = [], []
        for language in self.languages:
            sample = self._encode(np.array([ord(c) for c in samples[language]], np.int64))
            moves = suffix_automaton(sample.tolist())
            # Where a phrase begins: the state after each symbol alone, or the start for an unknown one.
            first = np.zeros(self.size, np.int32)
            first[list(moves[0])] = list(moves[0].values())
            moves[0] = {}
            self.parsers.append((PackedMoves(moves, self.size), first))
            self.bits.append(np.log2(max(2, len(sample))))
        self.most = np.full(len(self.languages), np.inf)
        for at, language in enumerate(self.languages):
            texts = (known or {}).get(language, [])
            if texts:
                costs, letters = self.costs(pa.array(texts, pa.string()))
                needed = (costs[at] / self.bits[at])[letters >= LEAST_LETTERS]
                self.most[at] = max(USUAL, SLACK * needed.max(initial=0))

    def _encode(self, points: np.ndarray) -> np.ndarray:
        """Symbols of code points, with runs of gaps merged."""
        symbols = self.symbols[points]
        gap = symbols == _GAP
        gap[1:] &= gap[:-1].copy()
        gap[:1] = False
        return symbols[~gap]

    def costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per symbol of every text in every language, and each text's letters."""
        texts = pc.fill_null(texts, "")
        lengths = pc.cast(pc.utf8_length(texts), pa.int64()).to_numpy(zero_copy_only=False)
        points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "replace"), np.uint32)
        symbols = self.symbols[points]
        rows = np.repeat(np.arange(len(lengths)), lengths)
        letters = np.bincount(rows, symbols != _GAP, len(lengths)).astype(np.int64)
        gap = symbols == _GAP
        gap[1:] &= gap[:-1].copy() & (rows[1:] == rows[:-1])
        gap[:1] = False
        symbols, lengths = symbols[~gap], lengths - np.bincount(rows, gap, len(lengths)).astype(np.int64)
        # Blocks of each text, longest first, so that each step walks a shrinking front part.
        blocks = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(lengths)), blocks)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begins = (np.cumsum(lengths) - lengths)[owner] + within * BLOCK
        sizes = np.minimum(BLOCK, lengths[owner] - within * BLOCK)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes, owner = begins[order], sizes[order], owner[order]
        active = np.searchsorted(-sizes, -np.arange(BLOCK), "left")
        states = [np.zeros(len(owner), np.int32) for _ in self.parsers]
        phrases = np.zeros((len(self.parsers), len(owner)), np.int32)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            n = int(active[step])
            symbol = symbols[begins[:n] + step]
            for (moves, first), state, count in zip(self.parsers, states, phrases):
                slot = moves.starts.take(state[:n]) + symbol
                ended = moves.owners.take(slot) != state[:n]
                count[:n] += ended
                state[:n] = np.where(ended, first.take(symbol), moves.targets.take(slot))
        total = np.stack([np.bincount(owner, p, len(lengths)) for p in phrases])
        return total * np.array(self.bits)[:, None] / np.maximum(lengths, 1), letters

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Best language and score of every text: how far it is ahead of the second."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        costs, letters = self.costs(texts)
        best = costs.argmin(axis=0)
        ranked = np.sort(costs, axis=0)
        second = ranked[1] if len(ranked) > 1 else np.full(len(letters), np.inf)
        score = np.where(letters > 0, 1 - ranked[0] / np.maximum(second, 1e-9), 0.0)
        names = np.array([*self.languages, UNDETERMINED], object)
        return names[np.where(letters > 0, best, len(self.languages))].tolist(), np.clip(score, 0, 1)

    def identified(self, texts: pa.Array) -> np.ndarray:
        """Whether every text has letters and some language's sample accounts for it."""
        if not self.languages:
            return np.ones(len(texts), bool)
        costs, letters = self.costs(texts)
        accounted = (costs / np.array(self.bits)[:, None] <= self.most[:, None]).any(axis=0)
        return (letters > 0) & (accounted | (letters < LEAST_LETTERS))


def learn_languages(docs: DataFrame, documents: int = 100, letters: int = 300) -> CrossParser:
    """Build the parser from a bounded sample of labelled documents.

    Per language at most twice ``documents`` texts outside the held-out part are drawn
    by a hash of their id, and from each a passage of at most ``letters`` characters
    anywhere in the text.  One half makes up the language's sample, the other shows how
    well that covers texts of the language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out("doc_id"))
        .select("lang", "doc_id")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= 2 * documents)
        .groupBy(F.col("doc_id").alias("chosen"), F.col("lang").alias("spoken"))
        .agg(F.min("place").alias("place"))
    )
    begin = 1 + F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.lit(1), F.length("text") - letters + 1))
    passages = (
        docs.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), (F.col("doc_id") == F.col("chosen")) & (F.col("lang") == F.col("spoken")))
        .select("lang", "place", F.col("text").substr(begin.cast("int"), F.lit(letters)).alias("passage"))
    )
    found: dict[str, list[str]] = {}
    for language, _, passage in sorted(tuple(r) for r in passages.collect() if r["passage"]):
        found.setdefault(language, []).append(passage)
    # Every other text, so that few labelled texts still serve both ends.
    return CrossParser({k: "\n".join(texts[::2]) for k, texts in found.items()}, {k: texts[1::2] for k, texts in found.items()})


def _identified(model):
    def run(batches):
        for whole in batches:
            for batch in slices(whole, 1):
                languages, scores = model.value.predict(batch.column(1))
                yield pa.record_batch({"id": batch.column(0), "lang_pred": pa.array(languages, pa.string()), "score": pa.array(scores, pa.float64())})

    return run


def identify_languages(spark: SparkSession, docs: DataFrame, model: CrossParser) -> DataFrame:
    """Return (doc_id, held_out, lang_pred, score) per row of ``docs``.

    A text without letters, and a null one, is ``und`` with score 0.  Equal costs
    go to the first language in alphabetical order.  Repeated rows come back
    repeated.
    """
    shared = spark.sparkContext.broadcast(model)
    found = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(_identified(shared), "id long, lang_pred string, score double")
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, model: CrossParser) -> DataFrame:
    """The rows of ``docs`` whose texts are in a known language, with all their columns.

    Null texts and texts without letters go.  Without any labelled text no language is
    known, and every row stays.
    """
    shared = spark.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def identified(batches):
        for whole in batches:
            for batch in slices(whole, text):
                yield batch.filter(pa.array(shared.value.identified(batch.column(text))))

    return docs.mapInArrow(identified, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of every stored document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(spark, docs, learn_languages(docs))
