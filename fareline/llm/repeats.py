"""Remove long passages that occur more than once, judged byte by byte over all texts.

Each string of ``length`` bytes is filed under its seed, the shorter string
inside it with the least hash.  Equal strings have equal seeds, so only the
stretches of text around a repeated seed can hold repeats.  Stretches of equal
seeds meet in one task, which builds a run-length index of them and marks the
long matches that it finds between different places.

Copies of a whole stretch are counted before any text moves, so texts in
thousands of copies cost one index entry.  Where too many different stretches
share a seed, they are filed again under longer seeds, and at last as whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.counting import packed_counts
from fareline.llm.filters import bit_field, may_be_key
from fareline.llm.run_index import MOST_BYTES, build_index, matching_statistics
from fareline.llm.words import _BYTE_VALUE, _INVERSE, _MULTIPLIER, Slice, mix, powers, slices
from fareline.sources.files import cut_lineage

SEED_BYTES = 32
#: Different stretches with one seed that an index takes; a stretch has less than twice ``length`` bytes.
MOST_STRETCHES = 1024
#: Bits per key of a filter, and the most bits, which are 16 MB; beyond that more rows pass.
BITS_PER_KEY = 16
MOST_BITS = 1 << 27


def stretches(piece: Slice, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Cut each text where the seed of its strings changes.

    Gives the hash of each seed, the hash of each stretch, its first and last
    byte, and the text it is from.  A stretch covers the strings that start in
    a row and share one seed, and no string is in two stretches.
    """
    data, bounds = piece.data, piece.offsets
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data), _MULTIPLIER), out=total[1:])
    undo = powers(len(data) + 1, _INVERSE)
    hashes = mix((total[seed:] - total[:-seed]) * undo[: len(data) - seed + 1])
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)  # of equals, the first
    wide, width = 1, length - seed + 1
    while wide < width:
        step = min(wide, width - wide)
        least, wide = np.minimum(least[:-step], least[step:]), wide + step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(place)), side="right") - 1
    whole = np.arange(len(place)) + length <= bounds[text + 1]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(place)) + length - 1
    start, stop = start[whole[start]], stop[whole[start]]
    return hashes[place[start]], mix((total[stop] - total[start]) * undo[start] + (stop - start).astype(np.uint64)), start, stop, text[start]


def key_filter(keys: DataFrame) -> tuple[Broadcast, int]:
    """A bit for the hash of every value in column ``key``; a few other values pass too."""
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(12, (keys.count() * BITS_PER_KEY).bit_length()))
    place = F.col("key").bitwiseAND(bits - 1)
    words = keys.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 31 as int))")).alias("bits")).toArrow()
    out = np.zeros(bits // 32, np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(out), bits


def passes(filter_words: np.ndarray, bits: int, keys: np.ndarray) -> np.ndarray:
    place = keys.astype(np.int64) & (bits - 1)
    return (filter_words[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1


FOUND = "seed long, stretch long, text_id long, key long, start long, stop long"


def repeated_stretches(texts: DataFrame, length: int, seed: int, parts: int) -> DataFrame:
    """Stretches of ``texts`` whose seed occurs elsewhere too, with their place in the original text."""
    counts = packed_counts(texts, lambda piece: stretches(piece, length, seed)[0], parts, least=2)
    kept, bits = key_filter(cut_lineage(counts.select("key"), "seeds"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, at = (batch.column(c).to_numpy() for c in ("text_id", "key", "at"))
            for piece in slices(batch.column("text")):
                seeds, hashes, start, stop, text = stretches(piece, length, seed)
                hit = passes(kept.value, bits, seeds.view(np.int64))
                row, shift = piece.first + text[hit], at[piece.first + text[hit]] - piece.offsets[text[hit]]
                columns = [seeds[hit].view(np.int64), hashes[hit].view(np.int64), ids[row], keys[row], start[hit] + shift, stop[hit] + shift]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=[c.split()[0] for c in FOUND.split(", ")])

    return cut_lineage(texts.mapInArrow(find, FOUND), "stretches")


def index_matches(pieces: DataFrame, length: int) -> DataFrame:
    """Spans (key, start, stop) of strings that two different stretches with one seed share."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size, last = 0, None

        def done() -> pa.RecordBatch:
            ends = np.cumsum([len(text) + 1 for *_, text in held])
            data = np.frombuffer(b"".join(text + b"\xff" for *_, text in held), np.uint8)  # this byte is in no text
            owner = np.repeat(np.arange(len(held)), np.diff(ends, prepend=0))
            place = np.arange(len(data))
            long = np.flatnonzero((matching_statistics(build_index(data)) >= length) & (place + length < ends[owner]))
            new = np.ones(len(long), bool)
            new[1:] = (np.diff(long) > 1) | (np.diff(owner[long]) > 0)
            first, final = long[new], long[np.append(new[1:], True)] if len(long) else long
            shift = np.array([start for _, start, _ in held])[owner[first]] - np.concatenate([[0], ends[:-1]])[owner[first]]
            keys = np.array([key for key, *_ in held], np.int64)[owner[first]]
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(first + shift), pa.array(final + length + shift)], names=["key", "start", "stop"])

        for batch in batches:
            for seed, key, start, text in zip(*(batch.column(c).to_pylist() for c in ("seed", "key", "start", "text"))):
                if size > MOST_BYTES // 2 and seed != last:
                    yield done()
                    held, size = [], 0
                held.append((key, start, text))
                size, last = size + len(text) + 1, seed
        if held:
            yield done()

    return pieces.repartition("seed").sortWithinPartitions("seed").mapInArrow(search, "key long, start long, stop long")


def cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of each stretch of ``wanted``, from one copy of its text."""
    kept, bits = key_filter(wanted.select(F.col("text_id").alias("key")).distinct())
    lists = wanted.groupBy("text_id").agg(F.collect_list(F.struct("seed", "key", "start", "stop")).alias("wanted"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(kept.value, bits, batch.column("text_id").to_numpy())))

    columns = texts.select("text_id", "at", "text")
    once = columns.mapInArrow(near, columns.schema).dropDuplicates(["text_id"])
    each = once.join(lists, "text_id").select("at", "text", F.explode("wanted").alias("w"))
    piece = F.expr("substring(text, cast(w.start - at + 1 as int), cast(w.stop - w.start as int))")
    return cut_lineage(each.select("w.seed", "w.key", "w.start", piece.alias("text")), "pieces")


def repeated_spans(texts: DataFrame, length: int, seeds: list[int], parts: int) -> list[DataFrame]:
    """Spans (key, start, stop) of ``texts`` in which every string of ``length`` bytes occurs elsewhere too.

    ``seeds`` are the seed lengths to try in turn; the last is ``length``, at
    which a seed has only one stretch.
    """
    found = repeated_stretches(texts, length, seeds[0], parts)
    # equal stretches have equal seeds
    alike = found.groupBy("stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min("text_id").alias("text_id"), *(F.min_by(c, "text_id").alias(c) for c in ("seed", "key", "start", "stop"))
    )
    alike = cut_lineage(alike, "distinct-stretches")
    # most stretches are copies; only those that may have none need to move to find out
    field, bits = bit_field(alike.where("copies = 1").select(F.col("stretch").alias("key")))
    alone = may_be_key(F.col("stretch"), field, bits)
    copied = found.where(alone).join(alike.where("copies > 1").select("stretch"), "stretch", "left_semi")
    spans = [part.select("key", "start", "stop") for part in (found.where(~alone), copied)]
    different = alike.groupBy("seed").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    varied = cut_lineage(alike.select("seed", "text_id", "key", "start", "stop").join(different, "seed"), "varied-stretches")
    if varied.isEmpty():
        return spans
    pieces = cut_out(texts, varied)
    crowded = varied.where(F.col("different") > MOST_STRETCHES).select("seed").distinct()
    spans.append(index_matches(pieces.join(crowded, "seed", "left_anti"), length))
    if not crowded.isEmpty():
        rest = pieces.join(crowded, "seed", "left_semi")
        rest = rest.select(F.xxhash64("key", "start").alias("text_id"), "key", F.col("start").alias("at"), "text")
        spans += repeated_spans(rest, length, seeds[1:], parts)
    return spans


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, what is left of the text as bytes, n_bytes, n_removed and n_spans.

    Reads ``doc_id`` and ``text`` and ignores other columns.  A byte goes if it
    lies in a string of ``length`` bytes that also starts anywhere else, in the
    same text or another.  So all copies of a passage go; what stays may end
    inside a character, and is therefore binary.  Texts shorter than ``length``
    stay whole.  A null text is an empty one.  Repeated rows are copies of each
    other.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.xxhash64(text).alias("key"), text.alias("text"))
    texts = rows.select(F.col("key").alias("text_id"), "key", F.lit(0).cast("long").alias("at"), "text").where(F.octet_length("text") >= length)
    parts = min(1 << 16, max(64, docs.count() // 5000))
    first = min(SEED_BYTES, length)
    spans = reduce(DataFrame.union, repeated_spans(texts, length, [first, (first + length) // 2, length], parts))
    spans = cut_lineage(spans.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans")
    schema = T.StructType([rows.schema["doc_id"]]).add("text", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, own in zip(batch.column("text"), batch.column("spans")):
                text, parts, end, runs = text.as_py(), [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in own.as_py() or []):
                    if start > end or not runs:
                        parts.append(text[end:start])
                        runs += 1
                    end = max(end, stop)
                parts.append(text[end:])
                kept.append(b"".join(parts))
                counts.append((len(text), len(text) - len(kept[-1]), runs))
            numbers = [pa.array([c[i] for c in counts], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), *numbers], names=schema.names)

    # texts that surely have no spans need not move to meet them
    field, bits = bit_field(spans.select("key"))
    near = may_be_key(F.col("key"), field, bits)
    none = F.lit(0).cast("long")
    whole = rows.where(~near).select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"))
    return rows.where(near).join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema).union(whole)
