"""Pack tokenised documents into fixed-length training sequences.

Every task packs the documents of its partition with sum-of-squares packing.  A
document's full windows become sequences of their own; its last, partial piece
goes to the open sequence whose fill level keeps the sum of squared level counts
smallest, which spreads the open sequences over many levels, so that a piece of
any size soon finds one it fills exactly.  The sequences still open at the end
are topped up from the emptiest ones, and the single rest is cut at powers of
two, so a task leaves no padding.
"""

from __future__ import annotations

import os
from collections import deque
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.llm.words import Words, slices

END_OF_DOCUMENT = 1
MAX_KNOWN_WORDS = 1_500_000
WORDS_AT_ONCE = 8192

PIECES = "id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts, encoding every distinct word once.

    For tokenizers that drop white space and never join across it, a text's ids
    are those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        # Entry 0 stands for the end of a document.
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.array([END_OF_DOCUMENT], np.uint32), np.array([0, 1])

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        data, starts, ends = words.data, words.starts[at].tolist(), words.ends[at].tolist()
        new: list[list[int]] = []
        # The tokenizer's results are large, so only some words are in hand at a time.
        for at in range(0, len(starts), WORDS_AT_ONCE):
            spans = zip(starts[at : at + WORDS_AT_ONCE], ends[at : at + WORDS_AT_ONCE])
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans]
            new += [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum([len(x) for x in new]) + self.bounds[-1]
        places = np.arange(len(new)) + len(self.bounds) - 1
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32)])
        self.bounds = np.concatenate([self.bounds, ends])
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, places)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column, each row closed by END_OF_DOCUMENT, and the row bounds."""
        words = Words(column, fold=None)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if new.any():
            self._learn(words, distinct[new], first[new])
        entries = self.place[np.searchsorted(self.known, distinct)][which]
        entries = np.insert(entries, words.rows[1:], 0)
        lengths = np.diff(self.bounds)[entries]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.bounds[entries] - ends + lengths, lengths)]
        closed = words.rows[1:] + np.arange(len(column))
        return ids, np.concatenate([[0], ends[closed]])


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordTokens:
    return WordTokens(tokenizer_json)


class SumOfSquares:
    """Open sequences by fill level; pieces are (document, start, ids, document length)."""

    def __init__(self, window: int):
        self.window = window
        self.count = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window)]

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece of ``size`` < window into a sequence; return it once full."""
        levels = np.flatnonzero(self.count[1 : self.window - size + 1]) + 1
        # Growth of the sum of squares when a sequence moves up from each level.
        growth = 2 * (self.count[levels + size] - self.count[levels] + 1)
        if len(levels) and levels[-1] == self.window - size:
            growth[-1] = 1 - 2 * self.count[levels[-1]]
        level = 0
        if len(levels) and growth.min() <= 2 * self.count[size] + 1:
            level = int(levels[len(levels) - 1 - np.argmin(growth[::-1])])
        sequence = self.open[level].pop() if level else []
        self.count[level] -= bool(level)
        sequence.append(piece)
        if level + size == self.window:
            return sequence
        self.open[level + size].append(sequence)
        self.count[level + size] += 1
        return None

    def close(self) -> list[list]:
        """Fill the fuller open sequences with the emptiest ones; cut the rest at powers of two."""
        waiting = deque(sequence for level in self.open for sequence in level)
        out, spare = [], []
        while waiting:
            sequence = waiting.pop()
            room = self.window - sum(len(p[2]) for p in sequence)
            while room and (spare or waiting):
                spare = spare or waiting.popleft()[::-1]
                room -= _move(spare, sequence, room)
            if room:
                spare = sequence[::-1]
            else:
                out.append(sequence)
        left = sum(len(p[2]) for p in spare)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            out.append([])
            while room:
                room -= _move(spare, out[-1], room)
        return out


def _move(pieces: list[tuple], sequence: list[tuple], room: int) -> int:
    """Move the last piece, or as much as fits, to a sequence; return its length."""
    doc, start, ids, total = pieces.pop()
    if len(ids) > room:
        pieces.append((doc, start + room, ids[room:], total))
        ids = ids[:room]
    sequence.append((doc, start, ids, total))
    return len(ids)


def _packed(tokenizer_json, window: int):
    def run(batches):
        encoder = _encoder(tokenizer_json.value)
        packer = SumOfSquares(window)
        sequence_id = TaskContext.get().partitionId() << 40

        def rows(sequences):
            nonlocal sequence_id
            out = []
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    out.append((doc, start, len(ids), ids.tobytes(), total, sequence_id, offset))
                    offset += len(ids)
                sequence_id += 1
            columns = zip(*out) if out else [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for whole in batches:
            for batch in slices(whole, 1):
                ids, bounds = encoder.encode(batch.column(1))
                bounds = bounds.tolist()
                full = []
                for doc, at, to in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                    total, start = to - at, 0
                    while total - start >= window:
                        full.append([(doc, start, ids[at + start : at + start + window], total)])
                        start += window
                    if start < total:
                        done = packer.place((doc, start, ids[at + start : to].copy(), total), total - start)
                        full += [done] if done else []
                yield rows(full)
        yield rows(packer.close())

    return run


def pack(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, window: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of ``window`` tokens.

    Returns one row per piece: the document's id, the ``start`` of the piece in
    its document, ``length``, ``token_ids`` (little-endian unsigned 32-bit), the
    document's token count, and the piece's sequence and offset there.  Every
    document ends with one closing token, so a null or empty text is one token.
    Repeated rows and null ids are packed like any other row.  Sequences are
    full, but for a few per task whose lengths are powers of two.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = spark.sparkContext.broadcast(f.read())
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _packed(tokenizer_json, window), PIECES
    )


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word-level tokenizer; token ids become checksums.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark, docs, os.path.join(folder, "word_bpe_49k.json")).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the stored corpus into sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
