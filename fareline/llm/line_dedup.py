"""Drop lines that many documents share, shuffling only lines that look repeated.

A first pass marks the hash of every document's lines in two Bloom filters:
one for hashes seen at least once, one for those seen at least twice.  Lines
outside the second filter occur in one document only and never leave their
task.  The others are counted exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.words import Slice, lines, lowered, slices, span_hashes, stripped
from fareline.sources.files import cut_lineage

PART_BITS = 1 << 20
#: Filter bits per document, and the most bits of a filter, which is 16 MB.
BITS_PER_DOCUMENT = 256
MOST_BITS = 1 << 27


def line_keys(piece: Slice, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each line's key, whether the key is long enough, and the bounds of the texts."""
    found = lines(piece)
    starts, ends = stripped(piece.data, found.starts, found.ends)
    points = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])
    return span_hashes(lowered(piece.data), starts, ends), points[ends] - points[starts] >= least_chars, found.bounds


def distinct_keys(piece: Slice, least_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct long enough keys of each text, with the text's place in the slice."""
    keys, long_enough, bounds = line_keys(piece, least_chars)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[long_enough]
    keys = keys[long_enough]
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new]


def filter_places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that a key sets."""
    return (keys & np.uint64(bits - 1)).astype(np.int64), (keys >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)


def repeat_filter(docs: DataFrame, bits: int, least_chars: int) -> np.ndarray:
    """The filter of keys seen at least twice, as packed bits.

    Tasks send the parts of their two filters in which a bit is set, packed;
    parts are merged as they arrive, so a task never holds more than its own
    share of the filters.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(bits, np.uint8)
        for batch in batches:
            for piece in slices(batch.column("text")):
                place, count = np.unique(np.concatenate(filter_places(distinct_keys(piece, least_chars)[0], bits)), return_counts=True)
                seen[place] = np.minimum(seen[place] + np.minimum(count, 2), 2)
        for part, own in enumerate(seen.reshape(-1, min(bits, PART_BITS))):
            if own.any():
                packed = [[zlib.compress(np.packbits(own >= n).tobytes(), 1)] for n in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array(p, pa.binary()) for p in packed)], names=["part", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[c]), np.uint8) for c in ("once", "twice"))
                if row["part"] in merged:
                    before = merged[row["part"]]
                    once, twice = before[0] | once, before[1] | twice | (before[0] & once)
                merged[row["part"]] = once, twice
        for part, (_, twice) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([twice.tobytes()], pa.binary())], names=["part", "twice"])

    parts = docs.select("text").mapInArrow(build, "part int, once binary, twice binary")
    out = np.zeros((max(1, bits // PART_BITS), min(bits, PART_BITS) // 8), np.uint8)
    for row in parts.repartition("part").mapInArrow(merge, "part int, twice binary").toLocalIterator():  # MOST_BITS at most
        out[row["part"]] = np.frombuffer(row["twice"], np.uint8)
    return out.ravel()


def suspects(docs: DataFrame, bits: int, least_chars: int) -> DataFrame:
    """(doc_id, key) for each document's keys that the filter takes for repeated."""
    twice = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, bits, least_chars))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = twice.value
        for batch in batches:
            for piece in slices(batch.column("text")):
                keys, owner = distinct_keys(piece, least_chars)
                hit = np.ones(len(keys), bool)
                for place in filter_places(keys, bits):
                    hit &= (packed[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                ids = batch.column("doc_id").take(pa.array(piece.first + owner[hit]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys[hit].view(np.int64))], names=["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pick, "doc_id long, key long")


def drop_shared_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """doc_id, text without the lines that many documents share, n_lines and n_dropped.

    Reads ``doc_id`` and ``text``.  A line's key is the line without white
    space at its ends, A-Z in lower case.  Keys of ``least_chars`` code points
    found in ``least_documents`` documents lose all their lines, or all but
    the first one in the document with the least id where ``keep_first``.
    A null or empty text is one empty line.  Every row counts as a document,
    repeated rows too.  An empty table gives an empty result.
    """
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(12, (docs.count() * BITS_PER_DOCUMENT).bit_length()))
    found = cut_lineage(suspects(docs, bits, least_chars), "suspect-lines")
    shared = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= least_documents)
    first = F.col("doc_id").eqNullSafe(F.col("first")) & F.lit(keep_first)
    per_document = found.join(shared, "key").groupBy(F.col("doc_id").alias("_id"))
    drops = per_document.agg(F.collect_set(F.when(~first, F.col("key"))).alias("drop"), F.collect_set(F.when(first, F.col("key"))).alias("thin"))
    schema = T.StructType().add("doc_id", "long").add("text", "string").add("n_lines", "long").add("n_dropped", "long")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column("text")):
                found, texts = lines(piece), len(piece.offsets) - 1
                keys, long_enough, bounds = line_keys(piece, least_chars)
                raw, out, dropped = piece.data.tobytes(), [], np.zeros(texts, np.int64)
                drop, thin = (batch.column(c).slice(piece.first, texts).to_pylist() for c in ("drop", "thin"))
                for i in range(texts):
                    a, b = bounds[i], bounds[i + 1]
                    if not drop[i] and not thin[i]:
                        out.append(raw[piece.offsets[i] : piece.offsets[i + 1]])
                        continue
                    own = keys[a:b]
                    gone = np.isin(own, np.array(drop[i] or [], np.int64).view(np.uint64))
                    again = np.ones(b - a, bool)
                    again[np.unique(own, return_index=True)[1]] = False
                    gone |= again & np.isin(own, np.array(thin[i] or [], np.int64).view(np.uint64))
                    gone &= long_enough[a:b]
                    dropped[i] = gone.sum()
                    out.append(b"\n".join(raw[found.starts[k] : found.ends[k]] for k in a + np.flatnonzero(~gone)))
                ids = batch.column("doc_id").slice(piece.first, texts)
                text = pa.array(out, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([ids, text, pa.array(np.diff(bounds)), pa.array(dropped)], names=schema.names)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(drops, texts["doc_id"].eqNullSafe(drops["_id"]), "left").drop("_id").mapInArrow(rewrite, schema)
