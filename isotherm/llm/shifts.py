"""Wu-Manber search for many word sequences at once.

All patterns of a matcher are equally long. A table indexed by a hash of two
neighbouring words says how far a search may move on when it sees them at the
end of a window: the full length if no pattern holds them, less the nearer they
come to a pattern's end. Where the table says 0, the patterns with that suffix
are compared word by word.

The search runs in numpy on many stretches of text at a time; each moves on by
its own shifts.
"""

from __future__ import annotations

import numpy as np

from isotherm.llm.words import Words, mix64, runs

TABLE_BITS = 18
# Words of a text that one stretch covers.
STRETCH = 512


class ShiftTable:
    """``patterns`` holds one row of word hashes for each pattern."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self.pair = min(2, self.length)
        longest = self.length - self.pair + 1
        self.shift = np.full(1 << TABLE_BITS, longest, np.int64)
        for end in range(self.pair - 1, self.length):
            np.minimum.at(self.shift, self._slot(patterns, end), self.length - 1 - end)
        suffix = self._suffix(patterns, self.length - 1)
        self.order = np.argsort(suffix, kind="stable")
        self.patterns, suffix = patterns[self.order], suffix[self.order]
        first = runs(suffix)
        self.suffixes, self.first, self.last = suffix[first], first, np.append(first, len(suffix))[1:]

    def _suffix(self, rows: np.ndarray, end: int) -> np.ndarray:
        """A hash of each row's two words (or one) up to ``end``."""
        before = rows[..., end - 1] if self.pair == 2 else np.uint64(0)
        return mix64(rows[..., end] + before * np.uint64(0x9E3779B97F4A7C15))

    def _slot(self, rows: np.ndarray, end: int) -> np.ndarray:
        return (self._suffix(rows, end) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words and pattern numbers of all occurrences."""
        hashes, ends = words.hashes, self._candidates(words)
        if not len(ends):
            return ends, ends
        around = hashes[ends[:, None] + np.arange(1 - self.length, 1)]
        suffix = self._suffix(around, self.length - 1)
        bucket = np.searchsorted(self.suffixes, suffix)
        bucket[bucket == len(self.suffixes)] = 0
        known = np.flatnonzero(self.suffixes[bucket] == suffix)
        at, last = self.first[bucket[known]], self.last[bucket[known]]
        found, which = [ends[:0]], [ends[:0]]
        while len(known):
            same = (self.patterns[at] == around[known]).all(axis=1)
            found.append(ends[known[same]] - self.length + 1)
            which.append(self.order[at[same]])
            at = at + 1
            more = at < last
            known, at, last = known[more], at[more], last[more]
        return np.concatenate(found), np.concatenate(which)

    def _candidates(self, words: Words) -> np.ndarray:
        """Positions where the table allows a pattern to end."""
        first, last = words.bounds[:-1] + self.length - 1, words.bounds[1:]
        pieces = np.maximum(-(-(last - first) // STRETCH), 0)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(first, pieces) + step * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(last, pieces))
        found = [at[:0]]
        while len(at):
            before = words.hashes[at - 1] if self.pair == 2 else np.uint64(0)
            pair = mix64(words.hashes[at] + before * np.uint64(0x9E3779B97F4A7C15))
            shift = self.shift[(pair >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        return np.concatenate(found)
