"""Score documents with an n-gram language model learnt from a part of them.

The model holds every word, pair and triple of the training documents, however
rare, so it grows with them and is never in one place.  Texts are taken in
blocks of a few megabytes:

1. Each block sends its distinct n-grams and their counts to the partitions of
   the model, which are ranges of the n-grams' hashes.
2. A partition adds the counts up and answers every block with the sums.
3. Each block builds a compact trie of its n-grams from the sums, whose
   searches smooth their probabilities, and scores its texts with it.

An n-gram travels once for each block, not for each time it is used, so a
frequent one loads its partition no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.ngram_trie import build_trie
from fareline.llm.words import Slice, mix, slices, words
from fareline.sources.files import cut_lineage

ORDER = 3
PRIOR = 32.0  # so many sightings of a context weigh as much as the shorter context
BLOCK_BYTES = 1 << 22
PART_BYTES = 1 << 22  # text whose n-grams one partition of the model holds
MOST_PARTS = 1 << 18
END = np.uint64(0x5E17E11CE0FD0C5)  # stands for the end of a text
STEP = np.uint64(0x9E3779B97F4A7C15)

DOCUMENTS = -1  # the part under which a block's own texts travel
BLOCK_SCHEMA = "block long, part int, words binary, ngrams binary"
ANSWER_SCHEMA = BLOCK_SCHEMA + ", tokens long, different long"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def token_hashes(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and one end each, and the bounds of the texts."""
    found = words(piece)
    return np.insert(found.hashes, found.bounds[1:], END), found.bounds + np.arange(len(found.bounds))


class Ngrams(NamedTuple):
    """The distinct n-grams of a block of texts, level by level."""

    keys: list[np.ndarray]  # rising; from the second level on context node * words + word
    hashes: list[np.ndarray]  # the same n-gram has the same hash in every block
    nodes: list[np.ndarray]  # per token the n-gram that ends there, or -1
    bounds: np.ndarray  # first token of each text, and the number of all tokens


def ngrams_of(piece: Slice) -> Ngrams:
    """An n-gram's node is its place in its level; none reaches over the start of a text."""
    tokens, bounds = token_hashes(piece)
    single, word = np.unique(tokens, return_inverse=True)
    keys, hashes, nodes = [single], [single], [word]
    for _ in range(1, ORDER):
        context = np.concatenate([[-1], nodes[-1][:-1]])
        context[bounds[:-1]] = -1
        inside = np.flatnonzero(context >= 0)
        key, back = np.unique(context[inside] * len(single) + word[inside], return_inverse=True)
        node = np.full(len(word), -1)
        node[inside] = back
        hashes.append(mix(hashes[-1][key // len(single)] * STEP + single[key % len(single)]))
        keys.append(key.astype(np.uint64))
        nodes.append(node)
    return Ngrams(keys, hashes, nodes, bounds)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: equal places of all numbers stand together."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def packed_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising keys and their counts."""
    return packed(np.concatenate([np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint64)]))


def unpacked_counts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.split(unpacked(data), 2)
    return np.cumsum(steps, dtype=np.uint64), counts


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Slice]]:
    """Number, rows and texts of each block of a task's rows; equal in every pass over the same rows."""
    number = 0
    for batch in batches:
        for piece in slices(batch.column("text"), BLOCK_BYTES):
            rows = batch.slice(piece.first, len(piece.offsets) - 1)
            yield (rows.column("task")[0].as_py() << 32) + number, rows, piece
            number += 1


def block_counts(rows: DataFrame, parts: int, spare_bits: int) -> DataFrame:
    """Per block and part of the model, the block's n-grams and how often its training texts have each."""
    edges = np.array([-(-(i << 32) // parts) << 32 for i in range(1, parts)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, own, piece in blocks(batches):
            found = ngrams_of(piece)
            learnt = np.repeat(~np.asarray(own.column("held_out")), np.diff(found.bounds))
            seen = [np.bincount(node[learnt & (node >= 0)], minlength=len(key)) for node, key in zip(found.nodes, found.keys)]
            longer, times = np.concatenate(found.hashes[1:]), np.concatenate(seen[1:])
            order = np.argsort(longer)
            columns = []
            for hashes, counts, spare in ((found.hashes[0], seen[0], 0), (longer[order], times[order], spare_bits)):
                cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
                keys = hashes >> np.uint64(spare)
                columns.append(pa.array([packed_counts(keys[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(parts, block)), pa.array(np.arange(parts, dtype=np.int32)), *columns], names=["block", "part", "words", "ngrams"])

    return rows.mapInArrow(count, BLOCK_SCHEMA)


def summed(asked: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """For each list of keys and counts the sums over all lists, and the sum of every distinct key."""
    lists = [unpacked_counts(data) for data in asked]
    _, place = np.unique(np.concatenate([keys for keys, _ in lists]), return_inverse=True)
    sums = np.bincount(place, weights=np.concatenate([counts for _, counts in lists])).astype(np.int64)
    ends = np.cumsum([len(keys) for keys, _ in lists])[:-1]
    return [packed(x) for x in np.split(sums[place], ends)], sums


def answer(part: pa.Table) -> pa.Table:
    """The counts over all training texts for the n-grams that each block has in one part of the model."""
    single, sums = summed(part["words"].to_pylist())
    longer, _ = summed(part["ngrams"].to_pylist())
    once = np.arange(len(single)) == 0  # the part's totals stand in one of its rows
    columns = [part["block"], part["part"], pa.array(single, pa.binary()), pa.array(longer, pa.binary()), pa.array(once * sums.sum()), pa.array(once * np.count_nonzero(sums))]
    return pa.table(columns, names=["block", "part", "words", "ngrams", "tokens", "different"])


def stored_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's rows as one compressed value."""
    for block, rows, _ in blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(rows)
        columns = [pa.array([block]), pa.array([DOCUMENTS], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([None], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "part", "words", "ngrams"])


def score_documents(docs: DataFrame, folds: int = 5, held_out_fold: int = 1, prior: float = PRIOR) -> DataFrame:
    """log10 probability of every text, by single words and by the n-gram model.

    Reads ``doc_id`` and ``text``.  Documents whose crc32 of the id leaves
    ``held_out_fold`` on division by ``folds`` are scored but not learnt from;
    one without an id is learnt from.  A text is its lower-cased words and an
    end; a null or empty one is an end alone.  ``base_score`` gives a token
    seen c times (c + 0.5) / (N + (V + 1) / 2).  Repeated rows are scored
    alike and each learnt from.  An empty table gives an empty result.  A very
    long text is a block of its own, which a task holds as a whole.

    ``docs`` is read twice and must give the same rows in the same order, as a
    stored table does; otherwise the job stops with an error.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out_fold, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text", F.spark_partition_id().alias("task"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = min(MOST_PARTS, max(64, size // PART_BYTES))
    # so many bits that one n-gram in a million is taken for another, at every size
    spare_bits = min(24, max(0, 44 - size.bit_length()))
    asked = block_counts(rows, parts, spare_bits).repartition(parts, "part")
    answers = cut_lineage(asked.groupBy("part").applyInArrow(answer, ANSWER_SCHEMA), "ngram-counts")
    total, different = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()

    def score(block: pa.Table) -> pa.Table:
        block = block.sort_by("part")
        if block["part"][0].as_py() != DOCUMENTS or len(block) != parts + 1:
            raise RuntimeError("the documents changed between two readings")
        own = pa.ipc.open_stream(block["words"][0].as_py()).read_all().combine_chunks().to_batches()[0]
        found = ngrams_of(next(slices(own.column("text"), 1 << 62)))
        single, longer = (np.concatenate([unpacked(x) for x in block[c][1:].to_pylist()]).astype(np.int64) for c in ("words", "ngrams"))
        hashes = np.concatenate(found.hashes[1:])
        if len(single) != len(found.keys[0]) or len(longer) != len(hashes):
            raise RuntimeError("the documents changed between two readings")
        counts = np.empty(len(longer), np.int64)
        counts[np.argsort(hashes)] = longer
        levels = list(zip(found.keys, [single, *np.split(counts, np.cumsum([len(k) for k in found.keys[1:-1]]))]))
        log_single = np.log10((single + 0.5) / (total + 0.5 * (different + 1)))
        word, first = found.nodes[0], found.bounds[:-1]
        model = build_trie(levels, log_single, prior).score(found.nodes)
        sums = [np.add.reduceat(v, first) for v in ((single[word] > 0).astype(np.int64), log_single[word], model)]
        columns = [own.column("doc_id"), own.column("held_out"), np.diff(found.bounds), sums[0], np.full(len(first), total), *sums[1:]]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=[c.split()[0] for c in SCORE_SCHEMA.split(", ")])

    met = rows.mapInArrow(stored_texts, BLOCK_SCHEMA).union(answers.select("block", "part", "words", "ngrams"))
    return met.repartition(parts, "block").groupBy("block").applyInArrow(score, SCORE_SCHEMA)
