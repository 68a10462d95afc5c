"""A run-length index of a text: its Burrows-Wheeler transform as runs, with samples at the ends of runs.

Suffixes are sorted, and the byte before each one gives the transform.  Where
texts repeat, equal bytes stand together and the transform has few runs.  Only
at the ends of runs is the match of two neighbouring suffixes measured.  All
other matches follow from these: one place further in the text, the match is
one byte shorter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Places take 21 bits, so that two ranks and a place fit into one number to sort.
PLACE_BITS = 21
MOST_BYTES = 1 << PLACE_BITS
FIRST_BYTES = 5


class RunIndex(NamedTuple):
    size: int
    symbols: np.ndarray  # the byte of each run; the start of the text counts as 256
    starts: np.ndarray  # where each run starts in the transform
    heads: np.ndarray  # place in the text of the first suffix of each run
    tails: np.ndarray  # and of the last
    matches: np.ndarray  # bytes that the first suffix of a run shares with the one before it


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of the text in the order of their suffixes; doubles the sorted depth until none are equal."""
    n = len(data)
    if n > MOST_BYTES:
        raise ValueError(f"an index holds {MOST_BYTES} bytes at most")
    places = np.arange(n, dtype=np.uint64)
    low, mask = np.uint64(PLACE_BITS), np.uint64(MOST_BYTES - 1)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(FIRST_BYTES, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(FIRST_BYTES):
        key = key * np.uint64(257) + padded[i : n + i]  # a text that ends comes before all bytes
    order = np.sort(key << low | places)
    new = np.ones(n, bool)
    new[1:] = order[1:] >> low != order[:-1] >> low
    order = (order & mask).astype(np.int64)
    slots, depth = np.arange(n), FIRST_BYTES  # slots of the order that are not settled
    rank = np.zeros(n + 1, np.uint64)  # of a suffix: the first slot of its equals, from 1; 0 past the end
    while True:
        group = np.maximum.accumulate(np.where(new, slots, 0))
        rank[order[slots]] = group + 1
        alone = new & np.append(new[1:], True)
        slots, group = slots[~alone], group[~alone]
        if not len(slots):
            return order
        own = order[slots]
        later = rank[np.minimum(own + depth, n)]
        # groups keep their slots, so a group's number may be its place among the unsettled slots
        packed = np.sort(group.astype(np.uint64) << np.uint64(2 * PLACE_BITS + 1) | later << low | own.astype(np.uint64))
        order[slots] = (packed & mask).astype(np.int64)
        new = np.ones(len(slots), bool)
        new[1:] = packed[1:] >> low != packed[:-1] >> low
        depth *= 2


def shared_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and at ``b`` have in common."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        x, y = a[going] + length[going], b[going] + length[going]
        inside = (x < n) & (y < n)
        going, x, y = going[inside], x[inside], y[inside]
        equal = words[x] == words[y]
        equal &= (np.maximum(x, y)[:, None] + np.arange(8)) < n
        first = np.where(equal.all(1), 8, np.argmin(equal, 1))
        length[going] += first
        going = going[first == 8]
    return length


def build_index(data: np.ndarray) -> RunIndex:
    order = suffix_array(data)
    before = np.where(order > 0, data[order - 1].astype(np.int64), 256)
    starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]])) if len(order) else np.zeros(0, np.int64)
    heads, tails = order[starts], order[np.append(starts[1:], len(order)) - 1] if len(order) else order
    matches = np.zeros(len(starts), np.int64)
    matches[1:] = shared_bytes(data, heads[1:], tails[:-1])
    return RunIndex(len(order), before[starts], starts, heads, tails, matches)


def matching_statistics(index: RunIndex) -> np.ndarray:
    """For every place of the text, the longest match of what follows with what follows any other place."""
    best = np.zeros(index.size, np.int64)
    places = np.arange(index.size)
    after = np.append(index.matches[1:], 0)  # a run's last suffix against the first of the next run
    for sampled, matches in ((index.heads, index.matches), (index.tails, after)):
        reach = np.zeros(index.size, np.int64)  # where the match of a sampled place ends
        last = np.zeros(index.size, np.int64)
        reach[sampled], last[sampled] = sampled + matches, sampled
        best = np.maximum(best, reach[np.maximum.accumulate(last)] - places)
    return best
