"""Words of whole texts and their hashes, computed column-wise in numpy.

An Arrow string column is one byte buffer plus offsets. A 256-entry table
marks the bytes that belong to words (every byte of a multi-byte UTF-8
character is at least 0x80, so byte classes are exact for ASCII separators),
word starts and ends fall out of one comparison, and each word's 64-bit hash
is a sum of its bytes' random values weighted by position. No Python object is
made per word.

``blocks`` cuts a column into runs of rows holding a bounded number of text
bytes, so that memory in a task depends on the longest single text, not on
the batch.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 15
# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def frugal(work: Callable) -> Callable:
    """``work``, a function of batches or of one or two tables, that gives unused
    memory back to the system when it is done. Spark keeps its Python processes from
    one stage to the next, and they would keep all they ever needed."""

    def release() -> None:
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    @functools.wraps(work)
    def of_batches(batches: Iterator) -> Iterator:
        yield from work(batches)
        release()

    def of_table(table: pa.Table) -> pa.Table:
        result = work(table)
        if table.nbytes > BLOCK_BYTES:
            release()
        return result

    def of_tables(left: pa.Table, right: pa.Table) -> pa.Table:
        result = work(left, right)
        release()
        return result

    if inspect.isgeneratorfunction(work):
        return of_batches
    return of_table if len(inspect.signature(work).parameters) == 1 else of_tables


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(ascending: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    if not len(ascending):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], ascending[1:] != ascending[:-1])))


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(first, last)`` of at most ``BLOCK_ROWS`` texts and
    ``max_bytes`` text bytes each, or of one longer text."""
    ends = _offsets(texts)[1:]
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else _offsets(texts)[0]
        last = max(min(int(np.searchsorted(ends, base + max_bytes, side="right")), first + BLOCK_ROWS), first + 1)
        yield first, last
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    raw = np.frombuffer(texts.buffers()[1], kind) if len(texts) else np.zeros(1, kind)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offsets into them; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a run of texts, in order: byte spans, hashes, and for each
    text the range ``bounds[i]:bounds[i + 1]`` of its words."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray,
                 bounds: np.ndarray):
        self.data, self.starts, self.ends, self.hashes, self.bounds = data, starts, ends, hashes, bounds

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The text (row) each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``n`` consecutive words within one text, and
        the index of each run's first word."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        acc = self.hashes[:total].copy()
        for k in range(1, n):
            acc *= np.uint64(0x9E3779B97F4A7C15)
            acc += self.hashes[k:total + k]
        inside = np.ones(total, bool)
        for edge in self.bounds[1:-1]:
            inside[max(edge - n + 1, 0):edge] = False
        at = np.flatnonzero(inside)
        return mix64(acc[at]), at


class WordSplitter:
    """Splits texts into runs of bytes outside ``separators``.

    ``lower`` maps A-Z to a-z first. One instance serves a whole task; it
    keeps the byte tables and position weights.
    """

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = False):
        self.fold = np.arange(256, dtype=np.uint8)
        if lower:
            self.fold[65:91] += 32
        self.inside = ~np.isin(self.fold, np.frombuffer(separators, np.uint8))
        self.values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[self.fold]
        self.values[~self.inside] = 0
        self._weigh(BLOCK_BYTES + 1)

    def _weigh(self, n: int) -> None:
        base = 0xD1342543DE82EF95
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        powers[1:] = pow(base, -1, 1 << 64)
        self.inverse = np.multiply.accumulate(powers)

    def split(self, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        if len(data) > len(self.powers):
            self._weigh(len(data))
        word = self.inside[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = word.copy()
        starts[1:] &= ~word[:-1] | edge[1:-1]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        if len(starts):
            sums = np.add.reduceat(self.values[data] * self.powers[:len(data)], starts)
            hashes = mix64(sums * self.inverse[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))
