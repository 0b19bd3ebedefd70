"""A compressed full-text index over sequences of words, searched backwards.

The index keeps the Burrows-Wheeler transform of its text in a wavelet tree: one bit per word
and level, with a counter for every 64 bits. A search extends a match to the left, word by
word, and holds the range of text suffixes that begin with the match. Many searches advance
together as numpy arrays.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a sequence, by prefix doubling; only ties are sorted again."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    fresh = np.append(True, np.diff(symbols[order]) != 0)[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    length = 1
    while True:
        ties = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(ties):
            return order
        tied = order[ties]
        after = tied + length
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + second
        again = np.argsort(key, kind="stable")
        tied, key = tied[again], key[again]
        order[ties] = tied
        split = np.append(True, np.diff(key) != 0)
        fresh[ties] = split
        rank[tied] = ties[np.maximum.accumulate(np.where(split, np.arange(len(ties)), 0))]
        length *= 2


class WaveletTree:
    """Counts, for any symbol, how often it stands before a place of a sequence."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = max(1, int(size - 1).bit_length())
        self.bits, self.ones, self.zeros = [], [], []
        values = np.arange(size)
        begin = np.zeros(size, np.int64)
        for level in reversed(range(self.levels)):
            bit = (symbols >> level) & 1 == 1
            padded = np.zeros((len(bit) // 64 + 1) * 64, bool)
            padded[: len(bit)] = bit
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            self.bits.append(words)
            self.ones.append(np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))[:-1].astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
            begin = self._down(len(self.bits) - 1, (values >> level) & 1 == 1, begin)
        self.begin = begin

    def _down(self, level: int, one: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a place of one level falls in the next, among zeros or among ones."""
        block = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        ones = self.ones[level][block] + np.bitwise_count(self.bits[level][block] & mask)
        return np.where(one, self.zeros[level] + ones, place - ones)

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        begin = self.begin[symbols]
        for level in range(self.levels):
            places = self._down(level, (symbols >> (self.levels - 1 - level)) & 1 == 1, places)
        return places - begin


class Index:
    """An index over sequences of symbols 1, 2, ...; each sequence counts ``weights`` times."""

    def __init__(self, sequences: np.ndarray, offsets: np.ndarray, weights: np.ndarray):
        count, sizes = len(offsets) - 1, np.diff(offsets)
        size = int(sequences.max(initial=0)) + 1
        # Each sequence ends in a mark of its own, so that no match runs on into the next.
        text = np.empty(len(sequences) + count, np.int64)
        marks = offsets[1:] + np.arange(count)
        inside = np.ones(len(text), bool)
        inside[marks] = False
        text[marks] = np.arange(count)
        text[inside] = sequences + count
        order = sort_suffixes(text)
        text[marks] = 0
        text[inside] = sequences
        self.tree = WaveletTree(text[order - 1], size)
        self.first = np.searchsorted(np.append(np.zeros(count, np.int64), np.sort(sequences)), np.arange(size))
        owner = np.repeat(np.arange(count), sizes + 1)
        self.weight = np.append(0, np.cumsum(weights[owner[order]], dtype=np.int64))
        self.size = len(text)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with a symbol and then what the ranges so far begin with."""
        places = self.tree.rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return self.first[symbols] + places[: len(symbols)], self.first[symbols] + places[len(symbols) :]

    def repeated(self, sequences: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
        """Which places of indexed sequences lie in a run of ``length`` symbols that the index has twice or more.

        From a run's end, a match grows to the left as long as it is found twice. Where it stops,
        every run that holds the stretch is unique, and the search goes on with the last end before it.
        """
        edges = np.zeros(len(sequences) + 1, np.int64)
        begin, end = offsets[:-1].copy(), offsets[1:].copy()
        begin, end = begin[end - begin >= length], end[end - begin >= length]
        at, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), self.size)
        while len(at):
            next_low, next_high = self.extend(sequences[at - 1], low, high)
            twice = self.weight[next_high] - self.weight[next_low] > 1
            at = at - twice
            low, high = np.where(twice, next_low, low), np.where(twice, next_high, high)
            stopped = ~twice | (at == begin)
            found = stopped & (end - at >= length)
            np.add.at(edges, at[found], 1)
            np.add.at(edges, end[found], -1)
            end = np.where(stopped, np.minimum(end - 1, at + length - 1), end)
            at = np.where(stopped, end, at)
            low, high = np.where(stopped, 0, low), np.where(stopped, self.size, high)
            going = end - begin >= length
            if not going.all():
                begin, end, at, low, high = (x[going] for x in (begin, end, at, low, high))
        return np.cumsum(edges[:-1]) > 0
