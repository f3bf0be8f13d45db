"""Sum-of-squares bin packing.

The packer knows its open bins only as counts per residual gap. An item goes
where the sum of the squared counts becomes smallest, a new bin included, which
keeps the open gaps spread out so that later items find an exact fit.
"""

from __future__ import annotations

import numpy as np


class SquaresPacker:
    """Places items of 1 to ``capacity`` units one after another.

    ``place`` returns the bin's number and the item's offset in it. Ties go to
    an open bin, then to the smallest gap left. Memory holds the open bins only.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bins = 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        room = self.capacity - size
        counts = self.counts
        # By left gap, 0 to room: the change of the squared counts with one bin more
        # at the left gap and one less at the gap it had. A gap of 0 closes a bin.
        had = counts[size:]
        cost = 2 * counts[:room + 1] + 1
        cost[0] = 0
        cost -= 2 * had - 1
        cost[had == 0] = np.iinfo(np.int64).max
        fresh = 2 * counts[room] + 1 if room else 0
        left = int(cost.argmin())
        if had[left] and cost[left] <= fresh:
            gap = left + size
            number = self.open[gap].pop()
            counts[gap] -= 1
        else:
            gap, left, number = self.capacity, room, self.bins
            self.bins += 1
        if left:
            self.open[left].append(number)
            counts[left] += 1
        return number, self.capacity - gap
