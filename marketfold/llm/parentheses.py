"""A tree as balanced parentheses, with the smallest excess of every block of positions."""

from __future__ import annotations

import numpy as np


class Parentheses:
    """Node i (in depth-first order) is the i-th opening parenthesis; its subtree lies up to its closing one.

    The excess at a position is the number of parentheses still open there. Minima are kept for blocks of
    1, 2, 4, ... positions. The excess moves by one at a time, so the first block with a small enough
    minimum holds the position that is looked for, and no maxima are needed.
    """

    def __init__(self, opens: np.ndarray):
        self.at = np.flatnonzero(opens)
        excess = np.cumsum(np.where(opens, 1, -1)).astype(np.int32)
        padded = np.full(1 << max(1, int(len(excess) - 1).bit_length()), np.iinfo(np.int32).max, np.int32)
        padded[: len(excess)] = excess
        self.lowest = [padded]
        while len(self.lowest[-1]) > 1:
            self.lowest.append(self.lowest[-1].reshape(-1, 2).min(axis=1))
        #: Nodes without children: an opening parenthesis right before a closing one.
        self.leaf = ~opens[self.at + 1]

    def find_close(self) -> np.ndarray:
        """The position of each node's closing parenthesis: the first one after it with a smaller excess."""
        want = self.lowest[0][self.at]
        at, found = self.at + 1, np.full(len(self.at), -1)
        for level, low in enumerate(self.lowest):  # up, to the first block that holds it
            open_, side = found < 0, at & 1 == 1
            hit = open_ & (side | (len(low) == 1))
            hit[hit] = low[at[hit]] < want[hit]
            found[hit] = level
            at = np.where(found < 0, (at + side) >> 1, at)
        for level in range(len(self.lowest) - 2, -1, -1):  # and down inside it
            down = found > level
            left = at[down] * 2
            at[down] = left + (self.lowest[level][left] >= want[down])
        return at

    def subtree_ends(self) -> np.ndarray:
        """For each node the number of the first node after its subtree."""
        return np.arange(len(self.at)) + (self.find_close() - self.at + 1) // 2


def inside(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of `values` over each node's subtree, by differences of one running sum."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[ends] - total[:-1]


def least_inside(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The minimum of `values` over each node's subtree, from two overlapping blocks of a power of two."""
    start, out = np.arange(len(values)), np.empty_like(values)
    level, size = values, 1
    while size <= len(values):
        here = (ends - start >= size) & (ends - start < 2 * size)
        out[here] = np.minimum(level[start[here]], level[ends[here] - size])
        level, size = np.minimum(level[: max(0, len(level) - size)], level[size:]), 2 * size
    return out
