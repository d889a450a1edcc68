"""Full-text index of word sequences: backward search and locate on a wavelet matrix."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``symbols``, where every 0 ends a sequence and is unlike all others.

    Ranks of twice the length are built from pairs of ranks until no two are equal,
    which takes no more steps than the longest sequence needs.
    """
    ends = symbols == 0
    n, n_ends = len(symbols), int(ends.sum())
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + n_ends - 1)
    rank = np.unique(rank, return_inverse=True)[1]  # word numbers may exceed the length of the text
    width = 1
    while True:
        next_rank = np.zeros(n, np.int64)
        next_rank[:n - width] = rank[width:] + 1
        key = np.where(rank < n_ends, rank * (n + n_ends + 1), rank * (n + n_ends + 1) + next_rank)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Counts of any symbol before any position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            set_ = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(set_)]))
            self.zeros.append(len(symbols) - int(set_.sum()))
            symbols = np.concatenate([symbols[set_ == 0], symbols[set_ == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for level, bit in enumerate(reversed(range(self.bits))):
            set_ = (symbol >> bit) & 1 == 1
            ones, zeros = self.ones[level], self.zeros[level]
            start = np.where(set_, zeros + ones[start], start - ones[start])
            end = np.where(set_, zeros + ones[end], end - ones[end])
        return end - start

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before it."""
        symbol, start = np.zeros_like(at), np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros):
            set_ = ones[at + 1] - ones[at] == 1
            start = np.where(set_, zeros + ones[start], start - ones[start])
            at = np.where(set_, zeros + ones[at], at - ones[at])
            symbol = symbol * 2 + set_
        return symbol, at - start


class FMIndex:
    """Index of word numbers from 1 up, in sequences that each end with a 0."""

    SAMPLE_EVERY = 8

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        self.n = len(symbols)
        self.wavelet = WaveletMatrix(symbols[order - 1].astype(np.int64))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        first = np.concatenate([[True], symbols[:-1] == 0])  # no walk leaves its sequence
        sampled = first[order] | (order % self.SAMPLE_EVERY == 0)
        self.sampled, self.sample_rank = sampled, np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase; phrases are aligned to the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for step in range(phrases.shape[1]):
            symbol = phrases[:, -1 - step].astype(np.int64)
            active = np.flatnonzero((step < lengths) & (low < high))
            known = symbol[active] < len(self.before) - 1
            high[active[~known]] = low[active[~known]]
            active = active[known]
            symbol = symbol[active]
            low[active] = self.before[symbol] + self.wavelet.rank(symbol, low[active])
            high[active] = self.before[symbol] + self.wavelet.rank(symbol, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, found by stepping back to the nearest sampled one."""
        rows = rows.copy()
        position = np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            done = self.sampled[rows[open_]]
            found = open_[done]
            position[found] = self.samples[self.sample_rank[rows[found]]] + steps
            open_ = open_[~done]
            symbol, rank = self.wavelet.symbol_and_rank(rows[open_])
            rows[open_] = self.before[symbol] + rank
            steps += 1
        return position
