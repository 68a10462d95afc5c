"""An n-gram trie with Elias-Fano coded levels and quantised log probabilities.

All levels are flat arrays that are read in place.  A node is the place of an n-gram in its level.
The keys of a level are ``context node * vocabulary + word``; they rise over
the whole level, so the successors of a context are one stretch of it, and a
word is looked up relative to its context by a successor search there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

U64 = np.uint64


class EliasFano:
    """Rising 64-bit values in about 2 + log2(range / count) bits each."""

    def __init__(self, count: int, low_bits: int, lows: np.ndarray, highs: np.ndarray, zeros: np.ndarray):
        self.count, self.low_bits, self.lows, self.highs, self.zeros = count, low_bits, lows, highs, zeros

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) + 1 if n else 1
        bits = min(63, max(0, (top // max(n, 1)).bit_length() - 1))
        lows = np.zeros(n * bits // 64 + 2, U64)
        low = values & U64((1 << bits) - 1)
        at = np.arange(n, dtype=np.int64) * bits
        word, shift = at >> 6, (at & 63).astype(U64)
        if bits:
            np.bitwise_or.at(lows, word, low << shift)
            over = (at & 63) + bits > 64
            np.bitwise_or.at(lows, word[over] + 1, low[over] >> (U64(64) - shift[over]))
        one = (values >> U64(bits)).astype(np.int64) + np.arange(n)
        highs = np.zeros((int(one[-1]) if n else 0) // 64 + 2, U64)
        np.bitwise_or.at(highs, one >> 6, U64(1) << (one & 63).astype(U64))
        empty = 64 - np.bitwise_count(highs).astype(np.int64)
        return cls(n, bits, lows, highs, np.cumsum(empty) - empty)

    def low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), U64)
        at = i * self.low_bits
        word, shift = at >> 6, (at & 63).astype(U64)
        upper = np.where(shift > 0, self.lows[word + 1] << ((U64(64) - shift) & U64(63)), U64(0))
        return ((self.lows[word] >> shift) | upper) & U64((1 << self.low_bits) - 1)

    def before_high(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part."""
        k = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left, bits, at = k - self.zeros[word], ~self.highs[word], np.zeros(len(k), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count((bits >> at.astype(U64)) & U64((1 << step) - 1)).astype(np.int64)
            on = left >= here
            left, at = left - here * on, at + step * on
        return np.where(high > 0, np.minimum(word * 64 + at - k, self.count), 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not self.count or not len(values):
            return np.full(len(values), -1)
        high, low = (values >> U64(self.low_bits)).astype(np.int64), values & U64((1 << self.low_bits) - 1)
        limit = int(self.zeros[-1]) + 64 - int(np.bitwise_count(self.highs[-1])) - 1
        inside = high < limit
        high = np.minimum(high, limit - 1)
        runs = np.flatnonzero(np.diff(high, prepend=-1))  # sorted values share their buckets' bounds
        length = np.diff(np.append(runs, len(high)))
        at, stop = (np.repeat(self.before_high(high[runs] + k), length) for k in (0, 1))
        open_, end = np.flatnonzero(at < stop), stop.copy()
        while len(open_):  # the first value in the bucket that is not smaller
            a, b = at[open_], end[open_]
            middle = (a + b) >> 1
            smaller = self.low(middle) < low[open_]
            at[open_], end[open_] = a, b = np.where(smaller, middle + 1, a), np.where(smaller, b, middle)
            open_ = open_[a < b]
        hit = inside & (at < stop) & (self.low(np.minimum(at, self.count - 1)) == low)
        return np.where(hit, at, -1)


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte per value, and the 256 means they stand for; steps are even over the range."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(256)
    edges = np.linspace(values.min(), values.max(), 257)[1:-1]
    codes = np.searchsorted(edges, values, side="left")
    number = np.bincount(codes, minlength=256)
    return codes.astype(np.uint8), np.bincount(codes, weights=values, minlength=256) / np.maximum(number, 1)


class Level(NamedTuple):
    keys: EliasFano
    logs: np.ndarray  # a byte per node: log10 probability of its last word after the others
    log_means: np.ndarray


class NgramTrie:
    """Levels from single words on; ``words`` single words have a place of their own."""

    def __init__(self, levels: list[Level], words: int):
        self.levels, self.words = levels, words

    def successors(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node in ``level`` (from 1 on) of ``word`` after the node ``context``, or -1."""
        out = np.full(len(word), -1)
        known = np.flatnonzero((context >= 0) & (word >= 0))
        asked, back = np.unique(context[known].astype(U64) * U64(self.words) + word[known].astype(U64), return_inverse=True)
        out[known] = self.levels[level].keys.find(asked)[back]
        return out

    def score(self, nodes: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each token, given per level the node of the n-gram that ends there, or -1."""
        total = self.levels[0].log_means[self.levels[0].logs[nodes[0]]]
        for level, node in zip(self.levels[1:], nodes[1:]):
            known = np.flatnonzero(node >= 0)
            total[known] = level.log_means[level.logs[node[known]]]
        return total


def build_trie(levels: list[tuple[np.ndarray, np.ndarray]], log_single: np.ndarray, prior: float) -> NgramTrie:
    """A trie from the sorted keys and the counts of each level.

    A word seen n times after a context seen m times gets the probability
    (n + prior * p) / (m + prior), where p is its probability after the
    context without its first word.  Each n-gram's own end must be in the
    level below, as it is when all n-grams of some texts are given.
    """
    words = len(levels[0][0])
    trie = NgramTrie([Level(EliasFano.build(levels[0][0]), *quantise(log_single))], words)
    chance, end = 10**log_single, np.full(words, -1)  # the node of each n-gram without its first word
    for depth, ((_, seen), (key, count)) in enumerate(zip(levels, levels[1:])):
        context, word = (key // U64(words)).astype(np.int64), (key % U64(words)).astype(np.int64)
        end = trie.successors(depth, end[context], word) if depth else word
        chance = (count + prior * chance[end]) / (seen[context] + prior)
        trie.levels.append(Level(EliasFano.build(key), *quantise(np.log10(chance))))
    return trie
