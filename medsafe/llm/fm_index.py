"""An FM-index over integer symbols: backward search by wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Finds all occurrences of many phrases in one sequence, without keeping the sequence.

    ``symbols`` are positive integers; 0 separates pieces, and no phrase may contain it.
    """

    def __init__(self, symbols: np.ndarray, every: int = 8) -> None:
        s = np.append(symbols + 1, 0).astype(np.int64)  # a single smallest symbol ends the sequence
        n = len(s)
        suffixes = self._suffixes(s)
        last = s[suffixes - 1]
        self.before = np.searchsorted(np.sort(s), np.arange(s.max() + 2))
        self.bits = max(1, int(s.max()).bit_length())
        self.zeros: list[np.ndarray] = []
        for b in reversed(range(self.bits)):
            one = (last >> b & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            last = np.concatenate([last[~one], last[one]])
        self.sampled = suffixes % every == 0
        self.positions = suffixes[self.sampled]
        self.samples_before = np.cumsum(self.sampled) - self.sampled
        self.size = n

    @staticmethod
    def _suffixes(s: np.ndarray) -> np.ndarray:
        """Suffix array by doubling the compared length."""
        n, step, rank = len(s), 1, s
        while True:
            key = rank * (max(int(rank.max()), n) + 2)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            new = np.zeros(n, np.int64)
            new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
            if new[order[-1]] == n - 1 or step >= n:
                return order
            rank, step = new, step * 2
            if step >= n:
                return np.argsort(rank, kind="stable")

    def ranks(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the last column."""
        lo, hi = np.zeros_like(at), at
        for level, zeros in enumerate(self.zeros):
            one = (symbols >> (self.bits - 1 - level) & 1).astype(bool)
            lo = np.where(one, zeros[-1] + lo - zeros[lo], zeros[lo])
            hi = np.where(one, zeros[-1] + hi - zeros[hi], zeros[hi])
        return hi - lo

    def symbols_at(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros_like(rows)
        for zeros in self.zeros:
            one = zeros[rows + 1] == zeros[rows]
            rows = np.where(one, zeros[-1] + rows - zeros[rows], zeros[rows])
            found = found * 2 + one
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffix rows for each phrase; ``phrases`` has a row for each."""
        lo = np.zeros(len(phrases), np.int64)
        hi = np.full(len(phrases), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            alive = np.flatnonzero(hi > lo)
            c = phrases[alive, column] + 1
            known = c < len(self.before) - 1
            hi[alive[~known]] = lo[alive[~known]]
            alive, c = alive[known], c[known]
            lo[alive] = self.before[c] + self.ranks(c, lo[alive])
            hi[alive] = self.before[c] + self.ranks(c, hi[alive])
        return lo, np.maximum(lo, hi)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffix rows, by stepping back to the nearest sampled one."""
        found, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            hit = self.sampled[rows[open_]]
            found[open_[hit]] = self.positions[self.samples_before[rows[open_[hit]]]] + steps
            open_ = open_[~hit]
            c = self.symbols_at(rows[open_])
            rows[open_] = self.before[c] + self.ranks(c, rows[open_])
            steps += 1
        return found
