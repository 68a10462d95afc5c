"""Counts of hashed keys over a text column, sent between tasks as packed blocks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.llm.words import mix, slices


def packed_counts(docs: DataFrame, keys_of: Callable, parts: int, least: int = 1) -> DataFrame:
    """(key, n) over the keys that ``keys_of`` finds in each slice of texts, where n is at least ``least``.

    A task sends its own counts as a few packed blocks, one for each part of
    the keys, which takes a fraction of the space of a row per key.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(keys_of(piece), return_counts=True) for piece in slices(batch.column("text"))]
            key, n = summed([k for k, _ in found], [n for _, n in found])
            part = (mix(key) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            key, n, part = key[order], n[order], part[order]
            names, starts = np.unique(part, return_index=True)
            blocks = [(np.diff(key[a:b], prepend=np.uint64(0)), n[a:b].astype(np.uint32)) for a, b in zip(starts, [*starts[1:], len(part)])]
            columns = [pa.array([zlib.compress(b[i].tobytes(), 1) for b in blocks], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(names), *columns], names=["part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = held.setdefault(row["part"], ([], []))
                keys.append(np.cumsum(np.frombuffer(zlib.decompress(row["keys"]), np.uint64), dtype=np.uint64))
                counts.append(np.frombuffer(zlib.decompress(row["counts"]), np.uint32))
                if len(keys) == 16:
                    key, n = summed(keys, counts)
                    held[row["part"]] = [key], [n]
        for keys, counts in held.values():
            key, n = summed(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(key[n >= least].view(np.int64)), pa.array(n[n >= least])], names=["key", "n"])

    packed = docs.select("text").mapInArrow(build, "part int, keys binary, counts binary")
    return packed.repartition("part").mapInArrow(merge, "key long, n long")


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    key, n = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
    order = np.argsort(key)
    key, total = key[order], np.concatenate([[0], np.cumsum(n[order])])
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[starts], np.diff(total[np.append(starts, len(key))])
