"""Word, span and shingle hashes of Arrow text columns, computed with numpy.

Texts are hashed from their UTF-8 bytes in segments of about a megabyte, so
memory stays flat however long a text is, and no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20

_random = np.random.default_rng(20240917)
_BYTE = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LENGTH = np.uint64(0x9E3779B97F4A7C15)

# White space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

# White space and ASCII characters other than letters and digits.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets; null counts as empty."""
    column = pc.fill_null(pc.cast(column, pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash data[starts[i]:ends[i]] for ascending spans that do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first, last = int(starts[0]), int(ends[-1])
    widths = np.diff(np.append(starts, last))
    place = np.arange(last - first) - np.repeat(starts - first, widths)
    values = _BYTE[data[first:last]] * _PLACE[place & 0xFFF]
    if widths.max() > 1 << 12:
        far = place >= 1 << 12
        values[far] *= _PLACE[(place[far] >> 12) & 0xFFF]
    lengths = ends - starts
    if (lengths != widths).any():
        values[place >= np.repeat(lengths, widths)] = 0
    return mix(np.add.reduceat(values, starts - first) + lengths.astype(np.uint64) * _LENGTH)


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes outside ``gaps``, cut at row bounds."""
    inside = ~gaps[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def segments(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces of about SEGMENT that split no word."""
    at = 0
    while at < len(data):
        to = at + SEGMENT
        while to < len(data):
            gap = np.flatnonzero(gaps[data[to : to + SEGMENT]])
            row = offsets[np.searchsorted(offsets, to)]
            to = min(int(row), to + int(gap[0]) if len(gap) else to + SEGMENT)
            if len(gap) or to == row:
                break
        to = min(to, len(data))
        yield at, to
        at = to


def slices(batch: pa.RecordBatch, text: int, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.cast(pc.binary_length(batch.column(text)), pa.int64()), 0).to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, append=-1)) + 1
    at = 0
    for to in ends.tolist():
        yield batch.slice(at, to - at)
        at = to


class Words:
    """The words of a text column: ``hashes`` in text order, the bytes between
    ``starts`` and ``ends`` in ``data``, and per row where its words begin in
    ``rows`` (one more entry than rows)."""

    def __init__(self, column: pa.Array, gaps: np.ndarray = WHITE_SPACE, fold: np.ndarray | None = LOWER):
        self.data, offsets = utf8(column)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for at, to in segments(self.data, offsets, gaps):
            part = self.data[at:to] if fold is None else fold[self.data[at:to]]
            inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to, "right")] - at
            starts, ends = word_spans(part, inner, gaps)
            found.append((span_hashes(part, starts, ends), starts + at, ends + at))
        self.hashes, self.starts, self.ends = map(np.concatenate, zip(*found))
        self.rows = np.searchsorted(self.starts, offsets)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has its whole word sequence as its only element; a
    row without words has none.
    """
    found = Words(column)
    words, rows = found.hashes, found.rows
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        whole += words[j : j + len(whole)] * _PLACE[j]
    whole = mix(whole)
    for at, to in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if to - at >= size:
            yield np.unique(whole[at : to - size + 1])
        elif to > at:
            short = (words[at:to] * _PLACE[: to - at]).sum(dtype=np.uint64, keepdims=True)
            yield mix(short ^ _PLACE[size + to - at])
        else:
            yield np.zeros(0, np.uint64)
