"""A tree as balanced parentheses: each node opens, holds its subtrees, and closes."""

from __future__ import annotations

import numpy as np


class Parentheses:
    """Finds where nodes close, by the least excess of ever larger blocks.

    The excess at a place is the number of nodes open there. A node closes at the
    first later place whose excess is below its own. For all nodes at once, the search
    climbs to the first block on its right that dips low enough, and descends into it.
    """

    def __init__(self, opening: np.ndarray) -> None:
        self.opening = opening
        self.excess = np.cumsum(np.where(opening, 1, -1))
        lowest = self.excess
        self._lowest = [lowest]
        while len(lowest) > 1:
            if len(lowest) % 2:
                lowest = np.append(lowest, np.iinfo(lowest.dtype).max)
                self._lowest[-1] = lowest
            lowest = lowest.reshape(-1, 2).min(axis=1)
            self._lowest.append(lowest)

    def closing(self, places: np.ndarray) -> np.ndarray:
        """The place where each node closes that opens at one of ``places``."""
        below = self.excess[places]
        block, height = places.copy(), np.full(len(places), -1)
        searching = np.arange(len(places))
        for level, lowest in enumerate(self._lowest[:-1]):
            at = block[searching]
            dips = (at % 2 == 0) & (lowest[at | 1] < below[searching])
            found = searching[dips]
            block[found] |= 1
            height[found] = level
            searching = searching[~dips]
            block[searching] >>= 1
        for level in range(len(self._lowest) - 1, 0, -1):
            inside = np.flatnonzero(height >= level)
            left = block[inside] * 2
            block[inside] = left + (self._lowest[level - 1][left] >= below[inside])
        return block

    def leaves(self) -> np.ndarray:
        """Whether a node without children opens at each place."""
        return self.opening & ~np.append(self.opening[1:], True)
