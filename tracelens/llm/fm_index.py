"""FM-index over a sequence of integer symbols, for many patterns at once.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix,
whose ranks drive the backward search; sampled suffix positions turn matching
rows into places in the sequence.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by prefix doubling.

    After each round only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(ranks, kind="stable")
    ranks = np.searchsorted(ranks[order], ranks)
    tied, width = np.arange(n), 1
    while True:
        sizes = np.bincount(ranks, minlength=n)
        tied = tied[sizes[ranks[tied]] > 1]
        if not len(tied):
            break
        follow = tied + width
        after = np.where(follow < n, ranks[np.minimum(follow, n - 1)] + 1, 0)
        resort = np.lexsort((after, ranks[tied]))
        tied, group, after = tied[resort], ranks[tied][resort], after[resort]
        index = np.arange(len(tied))
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        new_value = new_group | np.concatenate(([True], after[1:] != after[:-1]))
        group_start = np.maximum.accumulate(np.where(new_group, index, 0))
        value_start = np.maximum.accumulate(np.where(new_value, index, 0))
        ranks[tied] = group + value_start - group_start
        width *= 2
    order[ranks] = np.arange(n)
    return order


class WaveletMatrix:
    """Counts of a symbol before a position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(positions)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            positions = np.where(one, zeros + before[positions], positions - before[positions])
            starts = np.where(one, zeros + before[starts], starts - before[starts])
        return positions - starts


class FMIndex:
    """Index of a sequence of symbols of 1 or more."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols.astype(np.int64), 0)
        order = suffix_order(text)
        self.size = len(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last)
        self.first_row = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.sampled = order % sample_every == 0
        self.samples = order[self.sampled]
        self.sample_index = np.cumsum(self.sampled) - 1

    def rows(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that start with each pattern (one a line)."""
        start = np.zeros(len(patterns), np.int64)
        end = np.full(len(patterns), self.size)
        alive = (patterns < len(self.first_row) - 1).all(axis=1)
        end[~alive] = 0
        alive = np.flatnonzero(alive)
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[alive, column]
            start[alive] = self.first_row[symbols] + self.ranks.rank(symbols, start[alive])
            end[alive] = self.first_row[symbols] + self.ranks.rank(symbols, end[alive])
            alive = alive[end[alive] > start[alive]]
        return start, np.maximum(start, end)

    def locate(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: the pattern's number and its position in the sequence."""
        start, end = self.rows(patterns)
        counts = end - start
        which = np.repeat(np.arange(len(patterns)), counts)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + start[which]
        positions = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            found = self.sampled[rows]
            positions[open_[found]] = self.samples[self.sample_index[rows[found]]] + steps
            open_, rows = open_[~found], rows[~found]
            symbols = self.last[rows]
            rows = self.first_row[symbols] + self.ranks.rank(symbols, rows)
            steps += 1
        return which, positions
