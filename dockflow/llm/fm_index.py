"""FM-index over a sequence of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Positions of ``seq`` in the order of the suffixes that start there, by prefix doubling."""
    n = len(seq)
    rank = np.unique(seq, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        changes = np.empty(n, np.int64)
        changes[0] = 0
        np.cumsum(key[order][1:] != key[order][:-1], out=changes[1:])
        rank[order] = changes
        if changes[-1] == n - 1:
            return order
        step *= 2
        if step >= n:
            return order


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit plane per binary digit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        rest = symbols
        for bit in range(bits - 1, -1, -1):
            ones = (rest >> bit) & 1
            before = np.zeros(len(rest) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.planes.append((bit, before, len(rest) - int(before[-1])))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, before, zeros in self.planes:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


class FMIndex:
    """Index of runs of positive symbols.

    ``runs`` are laid end to end, each closed by a mark of its own that no
    phrase holds, so a match never crosses from one run into the next.
    """

    def __init__(self, symbols: np.ndarray, run_starts: np.ndarray):
        lengths = np.diff(np.append(run_starts, len(symbols)))
        place = np.repeat(np.arange(len(run_starts)), lengths) + np.arange(len(symbols))
        n = len(symbols) + len(run_starts)
        text = np.zeros(n, np.int64)
        text[place] = symbols
        marks = np.setdiff1d(np.arange(n), place, assume_unique=True)
        distinct = text + len(marks)
        distinct[marks] = np.arange(len(marks))  # marks differ, so the order is settled within a run
        order = suffix_order(distinct)
        self.n = n
        self.bwt = text[order - 1]
        top = int(text.max(initial=0)) + 1
        counts = np.bincount(text, minlength=top + 1)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.ranks = WaveletMatrix(self.bwt, max(1, top.bit_length()))
        origin = np.full(n, -1, np.int64)
        origin[place] = np.arange(len(symbols))
        since = np.zeros(n, np.int64)
        since[place] = np.arange(len(symbols)) - np.repeat(run_starts, lengths)
        # Kept suffix positions: each run's start and every SAMPLE_EVERY-th symbol after it.
        kept = (text > 0) & (since % SAMPLE_EVERY == 0)
        self.sampled = np.where(kept[order], origin[order], -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range [low, high) of each phrase; phrases are the rows, all of one length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.n, np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column]
            inside = symbol < len(self.first) - 1
            low[alive[~inside]] = high[alive[~inside]] = 0
            alive, symbol = alive[inside], symbol[inside]
            low[alive] = self.first[symbol] + self.ranks.rank(symbol, low[alive])
            high[alive] = self.first[symbol] + self.ranks.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in ``symbols`` of suffix rows, by walking back to the nearest kept position."""
        found = np.empty(len(rows), np.int64)
        waiting, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(waiting):
            at = self.sampled[rows]
            done = at >= 0
            found[waiting[done]] = at[done] + steps
            waiting, rows = waiting[~done], rows[~done]
            symbol = self.bwt[rows]
            rows = self.first[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return found
