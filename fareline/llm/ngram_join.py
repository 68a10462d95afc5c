"""Link documents whose sets of word n-grams are similar, by cutting the n-gram order into fragments.

All n-grams have one global order, that of their hashes.  Two sets that
differ in at most d n-grams agree fully in at least one of any d + 1
fragments of that order, so only sets with an equal fragment are compared.
A first comparison looks at one bit per fragment only, whether it holds an
odd number of n-grams.  Sets cannot have more unequal bits than n-grams in
which they differ, so this loses no link, and few unlike texts pass it.  The
second one counts the partial overlaps of the n-grams themselves, fragment by
fragment for many pairs at once, and sums them per pair.  No pair is ever
written out; what leaves a comparison is a link to the least member for each
group of linked documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.words import mix, shingle_hashes, slices, words
from fareline.sources.files import cut_lineage

BLOCK = 1024
COLUMNS_AT_ONCE = 8192
SIZE_STEP = 1.25
MOST_FILTER_BITS = 1 << 27


def size_classes(percent: int, largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least set size, number of fragments and spare fragments of each size class.

    A class has a fragment more than two of its sets can differ in, and some
    spare ones, so that fragments without any n-gram, which unlike texts
    often share, need not be looked at.
    """
    low = [1]
    while low[-1] < largest:
        low.append(max(low[-1] + 1, int(low[-1] * SIZE_STEP)))
    low = np.array(low)
    top = low[1:] - 1
    differ = 2 * top * (100 - percent) // (100 + percent)
    spare = np.where(differ > 0, 1 + np.ceil(differ / 16 + np.sqrt(differ) / 2).astype(np.int64), 0)
    return low[:-1], differ + 1 + spare, spare


def ngram_sets(piece, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the texts of a slice, in order within each text, and their bounds."""
    found = words(piece)
    texts = len(found.bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(found.bounds))
    grams = shingle_hashes(found.hashes, width) if len(owner) >= width else np.zeros(0, np.uint64)
    whole = np.flatnonzero(owner[: len(grams)] == owner[width - 1 :]) if len(grams) else np.zeros(0, np.int64)
    short = np.flatnonzero((np.diff(found.bounds) > 0) & (np.diff(found.bounds) < width))
    alone = [shingle_hashes(found.hashes[found.bounds[i] : found.bounds[i + 1]], width) for i in short]
    grams, owner = np.concatenate([grams[whole], *alone]), np.concatenate([owner[whole], short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(texts + 1))


def fragment_marks(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each fragment of each set, for every size class that a partner may be in, and the owners."""
    low, fragments, spare = size_classes(percent)
    sizes = np.diff(bounds)
    own = np.searchsorted(low, sizes, side="right") - 1
    last = np.searchsorted(low, sizes * 100 // percent, side="right") - 1
    marks, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in range(int((last - own).max(initial=0)) + 1):
        sets = np.flatnonzero((sizes > 0) & (own + step <= last) & (fragments[np.maximum(own + step, 0) % len(low)] > 1))
        if not len(sets):
            continue
        size_class = own[sets] + step
        count = fragments[size_class]
        rows = np.repeat(np.arange(len(sets)), sizes[sets])
        at = np.repeat(bounds[sets] - (np.cumsum(sizes[sets]) - sizes[sets]), sizes[sets]) + np.arange(len(rows))
        first = np.cumsum(count) - count
        place = first[rows] + (((grams[at] >> np.uint64(32)) * count[rows].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(place, minlength=int(count.sum()))
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams[at]), dtype=np.uint64)])
        ends = np.cumsum(held)
        owner = np.repeat(np.arange(len(sets)), count)
        name = (size_class[owner].astype(np.uint64) << np.uint64(40)) + (np.arange(len(owner)) - first[owner]).astype(np.uint64)
        mark = mix((total[ends] - total[ends - held]) ^ mix(name + np.uint64(1)))
        empty = np.bincount(owner[held == 0], minlength=len(sets))
        kept = (held > 0) | (empty > spare[size_class])[owner]
        marks.append(mark[kept])
        owners.append(sets[owner[kept]])
    marks, owners = np.concatenate(marks), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return marks[order], owners[order]


def odd_fragments(grams: np.ndarray) -> bytes:
    """A bit per fragment, set where it holds an odd number of n-grams; about as many fragments as n-grams."""
    level = fragment_level(len(grams))
    place = (grams >> np.uint64(64 - level)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=1 << level) & 1).astype(np.uint8)).tobytes()


def fragment_level(size: int | np.ndarray) -> int | np.ndarray:
    """log2 of the number of fragments that ``odd_fragments`` cuts a set of ``size`` n-grams into."""
    return np.maximum(3, np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))


def set_hashes(grams: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each whole set, the same for equal sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(salt)), dtype=np.uint64)])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def ngram_outlines(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its n-gram set, two hashes of the set (null if empty) and its odd fragments."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column("text")):
                grams, bounds = ngram_sets(piece, width)
                sizes = np.diff(bounds)
                keys = (pa.array(set_hashes(grams, bounds, salt), mask=sizes == 0) for salt in (1, 2))
                odd = pa.array([odd_fragments(grams[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())
                ids = batch.column("doc_id").slice(piece.first, len(sizes))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes.astype(np.int64)), *keys, odd], names=["doc_id", "n_shingles", "set_a", "set_b", "odd"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, "doc_id long, n_shingles long, set_a long, set_b long, odd binary")


def marked_fragments(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(mark, doc_id) for each fragment of each document's n-gram set.

    A task gives the marks of equal sets once, with the first document that
    has an id, so copies do not pile up behind a mark.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for piece in slices(batch.column("text")):
                grams, bounds = ngram_sets(piece, width)
                keys = set_hashes(grams, bounds, 1)
                new = np.zeros(len(keys), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= np.array([k not in sent for k in keys.tolist()], bool)
                sent.update(keys[new].tolist())
                marks, owners = fragment_marks(grams, bounds, percent)
                ids = batch.column("doc_id").slice(piece.first, len(keys)).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(marks[new[owners]].view(np.int64)), pa.array(ids[owners[new[owners]]])], names=["mark", "doc_id"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(build, "mark long, doc_id long")


def member_filter(stars: DataFrame) -> tuple[np.ndarray, int]:
    """A bit per hashed doc_id of the members of ``stars``, in at most ``MOST_FILTER_BITS`` bits.

    Few texts without a partner pass it; with more members than it has room
    for, more do, and the join behind it drops them.
    """
    members = stars.select("member").union(stars.select("hub")).distinct()
    bits = 1 << min(MOST_FILTER_BITS.bit_length() - 1, max(10, (16 * members.count()).bit_length()))
    place = filter_place("member", bits)
    own_bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(31)))
    held = members.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(own_bit).alias("set")).toArrow()
    out = np.zeros(bits // 32, np.uint32)
    out[held["word"].to_numpy()] = held["set"].to_numpy().astype(np.uint32)
    return out, bits


def filter_place(doc_id: str, bits: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(bits)).cast("int")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each two sets, counted fragment by fragment of their order."""
    n = len(sets)
    different, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((n, n), np.float32)  # whole numbers, exact up to 2**24
    for start in range(0, len(different), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        part = np.zeros((n, min(COLUMNS_AT_ONCE, len(different) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        overlap += part @ part.T
    return overlap.astype(np.int64)


def similar(sizes: np.ndarray, sets: list[bytes], percent: int) -> np.ndarray:
    """Which sets of n-grams are similar, as a square matrix."""
    shared = overlaps([np.frombuffer(s, np.uint64) for s in sets])
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def maybe_similar(sizes: np.ndarray, odd: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar by their odd fragments; all that are similar are among them."""
    levels = fragment_level(sizes)
    out = np.eye(len(sizes), dtype=bool)
    for level in np.unique(levels):
        near = np.flatnonzero((levels >= level) & (sizes * percent <= 100 << level))
        bits = []
        for k in near:
            own = np.unpackbits(np.frombuffer(odd[k], np.uint8))
            while len(own) > 1 << level:  # two fragments make one of the coarser cut
                own = own[::2] ^ own[1::2]
            bits.append(np.flatnonzero(own))
        count = np.array([len(b) for b in bits])
        unequal = count[:, None] + count[None, :] - 2 * overlaps(bits)
        total = sizes[near][:, None] + sizes[near][None, :]
        finest = np.minimum(levels[near][:, None], levels[near][None, :]) == level
        out[np.ix_(near, near)] |= finest & (unequal * (100 + percent) <= total * (100 - percent))
    return out


def first_of_groups(linked: np.ndarray) -> np.ndarray:
    """For each row the first row that it is linked with, directly or through others."""
    group = np.full(len(linked), -1)
    for i in range(len(linked)):
        if group[i] < 0:
            front = np.array([i])
            group[i] = i
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (group < 0))
                group[front] = i
    return group


def links_within_stars(stars: DataFrame, sets: DataFrame, linked: Callable[[np.ndarray, list[bytes], int], np.ndarray], percent: int) -> DataFrame:
    """Links (a, b) from members of a star (hub, member) to the least one that ``linked`` joins them with.

    ``sets`` has doc_id, n_shingles and body, which ``linked`` compares.  A
    large star is cut into blocks, and each two blocks meet in a group of
    their own, so no task gets more than two blocks of documents at once.
    """
    stars = stars.union(stars.select("hub", "hub").distinct())
    blocks = stars.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("member"), F.col("n")).cast("int")
    dealt = stars.join(blocks, "hub").select("hub", "member", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
    dealt = dealt.select("hub", F.col("member").alias("doc_id"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sizes, bodies = None, [], [], []

        def links() -> pa.RecordBatch:
            group = first_of_groups(linked(np.array(sizes), bodies, percent))
            found = [(ids[i], ids[g]) for i, g in enumerate(group) if ids[i] != ids[g]]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("hub", "i", "j", "doc_id", "n_shingles", "body")]
            for hub, i, j, doc, size, body in zip(*columns):
                if (hub, i, j) != key:
                    if len(ids) > 1:
                        yield links()
                    key, ids, sizes, bodies = (hub, i, j), [], [], []
                if ids and ids[-1] == doc and bodies[-1] == body:
                    continue  # a repeated row
                ids.append(doc)
                sizes.append(size)
                bodies.append(body)
        if len(ids) > 1:
            yield links()

    keys = ["hub", "i", "j"]
    met = sets.join(dealt, "doc_id").repartition(*keys).sortWithinPartitions(*keys, "doc_id")
    return met.select(*keys, "doc_id", "n_shingles", "body").mapInArrow(compare, "a long, b long")


def member_sets(docs: DataFrame, stars: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles and the n-grams (body) of the documents in ``stars``, and of few others."""
    held, bits = member_filter(stars)
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((shared.value[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1))
            for piece in slices(batch.column("text")):
                grams, bounds = ngram_sets(piece, width)
                packed = pa.array([grams[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                ids = batch.column("doc_id").slice(piece.first, len(packed))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds).astype(np.int64)), packed], names=["doc_id", "n_shingles", "body"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").withColumn("place", filter_place("doc_id", bits))
    return texts.mapInArrow(pack, "doc_id long, n_shingles long, body binary")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of n-grams and its component of similar documents.

    Reads ``doc_id`` and ``text``.  The set of a document holds its distinct
    runs of ``width`` lower-cased words; a shorter text is one run, and one
    without words has an empty set and stays alone.  Two documents link when
    the overlap of their sets is at least ``percent`` hundredths of their
    union.  ``component_id`` is the least doc_id reachable over links.

    Equal texts meet by a hash of the whole set before anything else, so any
    number of copies costs one comparison.  Repeated rows get a row each; rows
    without a doc_id are never compared with others and have a null
    component unless equal to one with an id.  An empty table gives an empty
    result.
    """
    sets = cut_lineage(ngram_outlines(docs, width), "ngram-outlines")
    key = ["set_a", "set_b"]
    first = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("n_shingles", "odd")))
    first = cut_lineage(first, "distinct-sets")
    copies = sets.select("doc_id", *key).join(first.where("copies > 1"), key).where("doc_id <> first").select("doc_id", "first")
    hub = F.first("doc_id").over(Window.partitionBy("mark").orderBy("doc_id"))  # a running frame keeps no rows back
    stars = marked_fragments(docs, width, percent).select(F.col("doc_id").alias("member"), hub.alias("hub")).where("member <> hub").distinct()
    for end in ("member", "hub"):  # the first document stands for all with an equal set
        named = copies.select(F.col("doc_id").alias(end), "first")
        stars = stars.join(named, end, "left").withColumn(end, F.coalesce("first", end)).drop("first")
    stars = cut_lineage(stars.where("member <> hub").select("hub", "member").distinct(), "candidate-stars")
    outlines = first.select(F.col("first").alias("doc_id"), "n_shingles", F.col("odd").alias("body"))
    maybe = links_within_stars(stars, outlines, maybe_similar, percent)
    stars = cut_lineage(maybe.select(F.col("b").alias("hub"), F.col("a").alias("member")).distinct(), "likely-stars")
    components = connected_components(links_within_stars(stars, member_sets(docs, stars, width), similar, percent))
    named = first.join(components, first["first"] == components["node"], "left").select(*key, F.coalesce("component", "first").alias("component_id"))
    return sets.select("doc_id", "n_shingles", *key).join(named, key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

