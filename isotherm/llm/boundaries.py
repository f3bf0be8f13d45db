"""A compressed set of ascending positions with select: the k-th position.

Positions are split by their upper bits into containers of 65,536 values. A
container is an array, a bitmap or a list of runs, whichever is smallest. Running
totals of their sizes find the container of a rank; the rest is a search in it.
"""

from __future__ import annotations

import numpy as np

SPAN = 1 << 16
BITMAP_BYTES = SPAN // 8


class BoundarySet:
    """Distinct ascending positions, compressed."""

    def __init__(self, positions: np.ndarray):
        upper = positions >> 16
        starts = np.flatnonzero(np.concatenate(([True], upper[1:] != upper[:-1]))) if len(positions) else np.zeros(0, np.int64)
        self.bases = upper[starts] << 16
        self.totals = np.append(starts, len(positions))
        self.containers = [self._container((positions[a:b] & (SPAN - 1)).astype(np.uint16))
                           for a, b in zip(self.totals, self.totals[1:])]

    @staticmethod
    def _container(low: np.ndarray) -> tuple[str, np.ndarray, np.ndarray | None]:
        first = np.flatnonzero(np.concatenate(([True], np.diff(low.astype(np.int64)) != 1)))
        if 4 * len(first) < min(2 * len(low), BITMAP_BYTES):
            return "runs", low[first], first
        if 2 * len(low) <= BITMAP_BYTES:
            return "array", low, None
        bits = np.zeros(SPAN, np.uint8)
        bits[low] = 1
        words = np.packbits(bits)
        return "bitmap", words, np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions at the given ranks, counted from 0."""
        places = np.searchsorted(self.totals, ranks, side="right") - 1
        found = np.empty(len(ranks), np.int64)
        for c in np.unique(places):
            here = places == c
            kind, data, counts = self.containers[c]
            local = ranks[here] - self.totals[c]
            if kind == "array":
                low = data[local].astype(np.int64)
            elif kind == "runs":
                run = np.searchsorted(counts, local, side="right") - 1
                low = data[run] + (local - counts[run])
            else:
                word = np.searchsorted(counts, local, side="right") - 1
                ones = np.cumsum(np.unpackbits(data[word][:, None], axis=1), axis=1)
                low = word * 8 + (ones <= (local - counts[word])[:, None]).sum(axis=1)
            found[here] = self.bases[c] + low
        return found
