"""Hard negatives for training embeddings: wrong neighbours that score close to an anchor's right ones.

Anchors are packed into spanning trees of near neighbours.  A candidate's score
with a child anchor differs from its score with the parent by at most the length
of the edge times the candidate's norm.  So bounds run down the tree, and exact
scores are worked out only for candidates whose bounds overlap the scores that
the anchor still looks for.

Candidates lie in blocks.  Each block is read once by one task, which takes one
tree after another past it and keeps the best of each anchor only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources.files import cut_lineage

BLOCK_ROWS = 1 << 14
TREE_ANCHORS = 1 << 10
CHUNK_ROWS = 1 << 11  # candidates whose bounds are held for a whole tree at a time

PACKED = "block long, tree long, width int, row binary, id binary, label binary, anchor binary, parent binary, vectors binary"


class Pack(NamedTuple):
    """Some vectors side by side; ``parent`` and ``anchor`` serve trees and blocks respectively."""

    row: np.ndarray
    id: np.ndarray
    label: np.ndarray
    anchor: np.ndarray
    parent: np.ndarray
    vectors: np.ndarray

    def fields(self, block: int | None, tree: int | None) -> dict:
        packed = {name: getattr(self, name).astype(np.int64).tobytes() for name in self._fields[:-1]}
        return {"block": block, "tree": tree, "width": self.vectors.shape[1], **packed, "vectors": self.vectors.astype(np.float64).tobytes()}


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Pack]]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            numbers = [np.frombuffer(row[name].as_buffer(), np.int64) for name in Pack._fields[:-1]]
            vectors = np.frombuffer(row["vectors"].as_buffer(), np.float64).reshape(len(numbers[0]), row["width"].as_py())
            yield row, Pack(*numbers, vectors)


def packed_rows(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "tree": pa.int64(), "width": pa.int32()}
    schema = pa.schema([(name.split()[0], kinds.get(name.split()[0], pa.binary())) for name in PACKED.split(", ")])
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts parents first, and each one's parent in that order (-1: the zero vector).

    Grows the least spanning tree from the zero vector, with which every score is 0.
    """
    squares = (vectors**2).sum(1)
    nearest, parent = squares.copy(), np.full(len(vectors), -1)
    order, at = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    for i in range(len(vectors)):
        new = int(np.argmin(nearest))
        order[i], at[new], nearest[new] = new, i, np.inf
        away = squares + squares[new] - 2 * (vectors @ vectors[new])
        closer = away < nearest
        closer[order[: i + 1]] = False
        nearest[closer], parent[closer] = away[closer], new
    return order, np.where(parent[order] < 0, -1, at[parent[order]])


def in_blocks(vectors: DataFrame, blocks: int, scale: float) -> DataFrame:
    """Deal the rows evenly into packed blocks; components become floor(scale * x)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None

        def done() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            column = table["embedding"].combine_chunks()
            values, ends = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(np.int64)
            long = np.diff(ends)
            data = np.zeros((len(long), max(1, int(long.max()))))
            row = np.repeat(np.arange(len(long)), long)
            data[row, np.arange(len(row)) - ends[row]] = np.floor(scale * values)
            ids = table["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            pick = lambda name: table[name].to_numpy(zero_copy_only=False)[order].astype(np.int64)
            rows = (at << 32) + np.arange(len(order))
            return packed_rows([Pack(rows, ids[order], pick("label"), pick("anchor"), np.zeros(0), data[order]).fields(at, None)])

        for batch in batches:
            block, start = batch.column("block").to_numpy(), 0
            for end in [*(np.flatnonzero(np.diff(block)) + 1), len(block)]:
                if at != block[start]:
                    if held:
                        yield done()
                    held, at = [], int(block[start])
                held.append(batch.slice(start, end - start))
                start = end
        if held:
            yield done()

    dealt = vectors.withColumn("block", F.monotonically_increasing_id() % blocks).repartition(blocks, "block").sortWithinPartitions("block")
    return dealt.mapInArrow(pack, PACKED)


def in_trees(blocks: DataFrame, trees: int) -> DataFrame:
    """The anchors of all blocks, near ones together, packed as spanning trees."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pack in unpacked(batches):
            own = np.flatnonzero(pack.anchor)
            signs = (pack.vectors[own, :16] > 0) @ (1 << np.arange(16)[: pack.vectors.shape[1]])
            one = [Pack(*(v[i : i + 1] for v in pack[:4]), np.zeros(0), pack.vectors[i : i + 1]).fields(int(s), int(pack.row[i])) for i, s in zip(own, signs)]
            yield packed_rows(one)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Pack] = []

        def done() -> pa.RecordBatch:
            width = max(p.vectors.shape[1] for p in held)
            vectors = np.concatenate([np.pad(p.vectors, ((0, 0), (0, width - p.vectors.shape[1]))) for p in held])
            order, parent = spanning_tree(vectors)
            numbers = [np.concatenate([p[i] for p in held])[order] for i in range(4)]
            return packed_rows([Pack(*numbers, parent, vectors[order]).fields(None, int(numbers[0][0]))])

        for _, pack in unpacked(batches):
            held.append(pack)
            if len(held) == TREE_ANCHORS:
                yield done()
                held.clear()
        if held:
            yield done()

    return blocks.mapInArrow(anchors, PACKED).repartitionByRange(trees, "block", "tree").mapInArrow(plant, PACKED)


class Search:
    """What one anchor looks for, and the best found so far: (slot, row, id, score) per slot.

    Slot s asks for the ``most`` best scores between ``low[s]`` and ``high[s]``;
    equal scores go by id.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int) -> None:
        self.low, self.high, self.most = low, high, most
        self.least = low.copy()  # what a new candidate must reach to matter
        self.row, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.slots = [np.zeros(0, np.int64)] * len(low)
        self.floor, self.ceiling = (low.min(), high.max()) if len(low) else (np.inf, -np.inf)

    def offer(self, row: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        self.row, self.id, self.score = np.append(self.row, row), np.append(self.id, id), np.append(self.score, score)
        order = np.lexsort((self.row, self.id, -self.score))
        self.row, self.id, self.score = self.row[order], self.id[order], self.score[order]
        wanted = np.zeros(len(order), bool)
        picks = []
        for s in range(len(self.low)):
            inside = np.flatnonzero((self.score >= self.low[s]) & (self.score <= self.high[s]))[: self.most]
            picks.append(inside)
            wanted[inside] = True
            if len(inside) == self.most:
                self.least[s] = self.score[inside[-1]]
        kept = np.cumsum(wanted) - 1
        self.slots = [kept[p] for p in picks]
        self.row, self.id, self.score = self.row[wanted], self.id[wanted], self.score[wanted]
        self.floor = self.least.min()


def search_tree(tree: Pack, block: Pack, searches: list[Search], same_label: bool) -> None:
    """Offer every anchor of ``tree`` the candidates of ``block`` that it may look for."""
    width = min(tree.vectors.shape[1], block.vectors.shape[1])  # missing components count as 0
    anchors = tree.vectors[:, :width]
    parents = np.where((tree.parent >= 0)[:, None], tree.vectors[tree.parent], 0.0)
    edges = np.sqrt(((tree.vectors - parents) ** 2).sum(1)) * (1 + 1e-9)
    for start in range(0, len(block.id), CHUNK_ROWS):
        rows = slice(start, start + CHUNK_ROWS)
        vectors, labels, row, id = block.vectors[rows, :width], block.label[rows], block.row[rows], block.id[rows]
        norms = np.sqrt((vectors**2).sum(1)) * (1 + 1e-9)
        low, high = np.zeros((len(anchors) + 1, len(norms))), np.zeros((len(anchors) + 1, len(norms)))  # the last: the zero vector
        for a, search in enumerate(searches):
            reach = edges[a] * norms
            np.subtract(low[tree.parent[a]], reach, out=low[a])
            np.add(high[tree.parent[a]], reach, out=high[a])
            overlap = (high[a] >= search.floor) & (low[a] <= search.ceiling) & ((labels == tree.label[a]) == same_label)
            if same_label:
                overlap &= row != tree.row[a]
            near = np.flatnonzero(overlap)
            if 4 * len(near) > len(norms):  # scores of all cost less than a copy of these, and give exact bounds below
                low[a] = high[a] = vectors @ anchors[a]
                score = low[a][near]
            else:
                score = vectors[near] @ anchors[a]
                low[a][near] = high[a][near] = score
            hit = (score >= search.floor) & (score <= search.ceiling)
            if hit.any():
                search.offer(row[near[hit]], id[near[hit]], score[hit])


FOUND = "tree long, anchor_row long, anchor_id long, slot int, found_row long, found_id long, score long"


def best_of_blocks(blocks: DataFrame, trees: DataFrame, count: int, most: int, same_label: bool, searches_of: Callable) -> DataFrame:
    """The ``most`` best rows of every block for each slot of each anchor's search."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for fields, pack in unpacked(batches):
            if not fields["tree"].is_valid:
                block = pack
                continue
            if block is None:
                continue
            searches = searches_of(fields, pack)
            search_tree(pack, block, searches, same_label)
            found = [(a, s, p) for a, search in enumerate(searches) for s, p in enumerate(search.slots) if len(p)]
            if found:
                long = [len(p) for _, _, p in found]
                anchor = np.repeat([a for a, _, _ in found], long)
                slot = np.repeat([s for _, s, _ in found], long).astype(np.int32)
                taken = [np.concatenate([getattr(searches[a], name)[p] for a, _, p in found]) for name in ("row", "id", "score")]
                tree = np.full(len(anchor), fields["tree"].as_py())
                columns = [tree, pack.row[anchor], pack.id[anchor], slot, taken[0], taken[1], taken[2].astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=[c.split()[0] for c in FOUND.split(", ")])

    visits = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")))
    both = blocks.unionByName(visits, allowMissingColumns=True)
    found = both.repartition(count, "block").sortWithinPartitions("block", F.col("tree").asc_nulls_first()).mapInArrow(scan, FOUND)
    best = Window.partitionBy("anchor_row", "slot").orderBy(F.desc("score"), "found_id", "found_row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90, scale: float = 256.0
) -> DataFrame:
    """The best-scoring rows of other labels that stay within a share of each positive's score.

    Reads ``vec_id``, ``label`` (both integers) and ``embedding``, and ignores
    other columns.  Components become floor(scale * x), so that scores, inner
    products, are exact integers (up to 2**53).  An anchor's positives are its
    best other rows of the same label.  For each positive the negatives score
    from ``low_percent`` to ``high_percent`` of what it scores; equal scores go
    by ``vec_id``.

    Rows without an id, a label or a vector, or with a component that is null
    or not finite, take no part.  Missing components of shorter vectors count
    as 0.  Repeated rows each count on their own.  An anchor that finds no
    positive, or none within the window, has no row; nor has an empty table.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    anchor = F.coalesce(is_anchor, F.lit(False)).cast("long").alias("anchor")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), anchor, "embedding")
    total, anchors = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("anchor"), F.lit(0))).first()
    count = max(-(-total // BLOCK_ROWS), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-total // CHUNK_ROWS)), 1)
    blocks = cut_lineage(in_blocks(rows, count, scale), "vector-blocks")
    trees = cut_lineage(in_trees(blocks, -(-anchors // TREE_ANCHORS) or 1), "anchor-trees")

    def all_of_label(_, tree: Pack) -> list[Search]:
        return [Search(np.full(1, -np.inf), np.full(1, np.inf), positives) for _ in tree.id]

    best = best_of_blocks(blocks, trees, count, positives, True, all_of_label)
    best = cut_lineage(best.select("tree", "anchor_row", "anchor_id", "rank", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def windows(fields: dict, tree: Pack) -> list[Search]:
        wanted: dict[int, list[int]] = {}
        for one in fields["wanted"].as_py():
            wanted.setdefault(one["anchor_row"], []).append((one["rank"], one["positive_score"]))
        out = []
        for row in tree.row.tolist():
            scores = [score for _, score in sorted(wanted.get(row, []))]
            low, high = [-(-low_percent * s // 100) for s in scores], [high_percent * s // 100 for s in scores]
            out.append(Search(np.array(low, float), np.array(high, float), negatives))
        return out

    wanted = best.groupBy("tree").agg(F.collect_list(F.struct("anchor_row", "rank", "positive_score")).alias("wanted"))
    found = best_of_blocks(blocks, trees.join(wanted, "tree"), count, negatives, False, windows)
    found = found.select("anchor_row", "anchor_id", (F.col("slot") + 1).alias("slot"), F.col("rank").alias("place"), "found_id", "score")
    return found.join(best.drop("tree", "anchor_id").withColumnRenamed("rank", "slot"), ["anchor_row", "slot"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
