"""Vectorised word and line hashing over Arrow text columns, for use inside Spark tasks.

A word is a run of bytes outside space and the controls 9 to 13, so UTF-8
texts are cut at the byte level without decoding them.  A batch is worked
through in slices of a few megabytes, which bounds a task's memory whatever
the length of the batch; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class Slice(NamedTuple):
    """Some consecutive texts of a batch: their bytes and where each text ends."""

    first: int  # row of the batch that the slice starts with
    data: np.ndarray  # uint8, the bytes of all texts of the slice
    offsets: np.ndarray  # int64, one more than texts


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``limit`` bytes; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield Slice(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64; those for one slice are kept for the next."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, min(2 * n, SLICE_BYTES + 1)), base, dtype=np.uint64)
        kept[:1] = 1
        kept = np.cumprod(kept, dtype=np.uint64)
        if len(kept) <= 4 * SLICE_BYTES:
            _POWERS[base] = kept
    return kept[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order and remainders look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data), _MULTIPLIER), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(data) + 1, _INVERSE)[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # byte offset of each word in the slice
    ends: np.ndarray
    bounds: np.ndarray  # first word of each text, and the number of all words


def words(piece: Slice, lower: bool = True) -> Words:
    """The words of each text of a slice; ``lower`` turns A-Z to lower case before hashing."""
    data, offsets = piece.data, piece.offsets
    inside = np.empty(len(data) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[data]
    inside[-1] = False
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]  # texts touch each other in the slice
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(_LOWER[data] if lower else data, starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words; a shorter text gives one hash of all its words."""
    n = len(word_hashes)
    width = min(width, n)
    if not n:
        return word_hashes
    out = np.full(n - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(_MULTIPLIER) + word_hashes[i : n - width + 1 + i]
    return mix(out)


class Lines(NamedTuple):
    starts: np.ndarray  # byte offset of each line in the slice
    ends: np.ndarray  # where it ends, before the line break
    bounds: np.ndarray  # first line of each text, and the number of all lines


def lines(piece: Slice) -> Lines:
    """The lines of each text of a slice, cut at line feeds; an empty text is one empty line."""
    breaks = np.flatnonzero(piece.data == 10)
    starts = np.sort(np.concatenate([piece.offsets[:-1], breaks + 1]))  # a text may start where a line does
    ends = np.sort(np.concatenate([breaks, piece.offsets[1:]]))
    before = np.searchsorted(breaks, piece.offsets)
    return Lines(starts, ends, before + np.arange(len(before)))


def stripped(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without white space at both ends; an empty one for spans of white space only."""
    solid = np.flatnonzero(~_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    some = first <= last
    solid = np.append(solid, 0)
    return np.where(some, solid[first], starts), np.where(some, solid[last] + 1, starts)


def lowered(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]
