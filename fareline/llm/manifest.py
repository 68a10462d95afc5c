"""Merkle manifest of a table: one digest per row, a root for everything, and a witness per row.

Rows are the leaves of one tree per group, in the order of their key.  While
more than one node remains, every ``FANOUT`` consecutive nodes are hashed into
one.  The subroots of the groups form a last tree of the same kind.

Leaves are appended to the tree one after another.  A leaf has only a partial
witness while the subtrees above it are open, and every sibling completed later
extends it.  Blocks of leaves are aligned with the tree, so they grow side by
side in different tasks; their roots are further appends, one block up.

A witness holds, level by level, the number of siblings before and after the
node and the digests of these siblings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.sources.files import cut_lineage

FANOUT = 8
LEVELS = 4  # of the tree in one block: 4,096 leaves
DIGEST_BYTES = 32


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields).cast("binary"), 256))


def node_digest(children: Sequence[bytes]) -> bytes:
    """SHA-256 of the digests of a node's children, each as lower-case hex text."""
    return sha256(b"".join(children).hex().encode()).digest()


class Subtree(NamedTuple):
    digest: bytes
    witnesses: list[bytearray]  # one per leaf below, in order


class Appender:
    """A tree of up to ``levels`` levels that takes leaves from left to right."""

    def __init__(self, levels: int) -> None:
        self.levels = levels
        self.open: list[list[Subtree]] = [[]]

    def append(self, digest: bytes) -> None:
        self._add(0, Subtree(digest, [bytearray()]))

    def _add(self, level: int, node: Subtree) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FANOUT and level < self.levels:
            self._close(level)

    def _close(self, level: int) -> None:
        """Hash the open nodes of ``level`` into one and extend the witness of every leaf by its new siblings."""
        run, self.open[level] = self.open[level], []
        digests = [node.digest for node in run]
        for i, node in enumerate(run):
            step = bytes((i, len(run) - 1 - i)) + b"".join(digests[:i] + digests[i + 1 :])
            for witness in node.witnesses:
                witness += step
        self._add(level + 1, Subtree(node_digest(digests), [w for node in run for w in node.witnesses]))

    def finish(self, nodes: int) -> Subtree:
        """Close what is open and return the top node; ``nodes`` counts the whole group, in all its blocks."""
        level = 0
        while nodes > 1 and level < self.levels:
            if self.open[level]:
                self._close(level)
            nodes, level = -(-nodes // FANOUT), level + 1
        return self.open[level][0]


def _grown(nodes: DataFrame, levels: int) -> DataFrame:
    """Add to every node its witness inside its block, and the block's own digest as ``top``."""
    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T.BinaryType()), T.StructField("top", T.BinaryType())])
    block = FANOUT**levels
    group, place, size, digest = (nodes.columns.index(c) for c in ("group", "place", "size", "digest"))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tree, at, nodes_in_group = Appender(levels), None, 0

        def finished() -> pa.RecordBatch:
            top = tree.finish(nodes_in_group)
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            witnesses = pa.array([bytes(w) for w in top.witnesses], pa.binary())
            return pa.RecordBatch.from_arrays([*rows.columns, witnesses, pa.array([top.digest] * len(rows), pa.binary())], names=schema.names)

        for batch in batches:
            start = 0
            keys = zip(batch.column(group).to_pylist(), batch.column(place).to_pylist())
            for i, (name, number) in enumerate(keys):
                if at != (name, number // block):
                    if i > start:
                        held.append(batch.slice(start, i - start))
                    if held:
                        yield finished()
                    held, tree, start = [], Appender(levels), i
                    at, nodes_in_group = (name, number // block), batch.column(size)[i].as_py()
                tree.append(batch.column(digest)[i].as_py())
            held.append(batch.slice(start))
        if held:
            yield finished()

    dealt = nodes.repartition("group", F.floor(F.col("place") / block)).sortWithinPartitions("group", "place")
    return dealt.mapInArrow(grow, schema)


def _tree(nodes: DataFrame, levels: int) -> DataFrame:
    """Add to every node its whole witness and the root of its group as ``top``."""
    grown = cut_lineage(_grown(nodes, levels), "witnesses")
    leaves = FANOUT**levels
    if (grown.agg(F.max("size")).first()[0] or 0) <= leaves:
        return grown
    block = F.floor(F.col("place") / leaves).cast("long")
    roots = grown.where(F.col("place") % leaves == 0)
    size = F.ceil(F.col("size") / leaves).cast("long")
    above = _tree(roots.select("group", block.alias("place"), size.alias("size"), F.col("top").alias("digest")), levels)
    above = above.select("group", F.col("place").alias("_block"), F.col("witness").alias("_more"), F.col("top").alias("_top"))
    joined = grown.withColumn("_block", block).join(above, ["group", "_block"])
    return joined.withColumns({"witness": F.concat("witness", "_more"), "top": F.col("_top")}).drop("_block", "_more", "_top")


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Number the rows of each group from 0 as ``place``, and add the group's ``size``.

    Rows are sorted by ranges over all groups, so a large group spreads over
    many tasks; equal rows are told apart by their place in the input, so they
    do too.  The order is written before places are counted from it.
    """
    by = [F.col(group), *order, "_tie"]
    spread = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    stored = cut_lineage(spread.drop("_tie").withColumn("_row", F.monotonically_increasing_id()), "ordered-rows")
    stored = stored.withColumn("_part", F.shiftright("_row", 33))
    everything = Window.partitionBy(group)
    before = everything.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    parts = parts.select(group, "_part", F.sum("_rows").over(everything).alias("size"), (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return stored.join(parts, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def build_manifest(leaves: DataFrame, carry: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """Leaf, subroot, root and witness of every row of ``leaves``.

    Reads ``key`` (the order inside a group), ``group`` and ``leaf`` (from
    ``leaf_digest``); also returns the columns named in ``carry``.  A task holds
    the tree of ``FANOUT ** levels`` leaves at a time.  Rows without a group form one of their own, which comes first; those without a
    key come first in their group.  Repeated rows are leaves of their own, in
    the order of their digests.  An empty table gives an empty result.
    """
    name = F.coalesce(F.concat(F.lit(":"), F.col("group").cast("string")), F.lit("-"))
    rows = cut_lineage(leaves.select(name.alias("group"), "key", F.col("leaf").alias("digest"), *(F.col(c).alias(f"carried_{c}") for c in carry)), "leaves")
    trees = _tree(numbered(rows, "group", ["key", "digest"]), levels)
    subroots = trees.where("place = 0").select(F.lit("all").alias("group"), F.col("group").alias("name"), F.col("top").alias("digest"))
    total = _tree(numbered(subroots, "group", ["name"]), levels)
    total = total.select(F.col("name").alias("group"), F.col("witness").alias("_more"), F.col("top").alias("root"))
    return trees.join(total, "group").select(
        "key",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("witness", "_more").alias("witness"),
        *(F.col(f"carried_{c}").alias(c) for c in carry),
    )


def siblings(witness: bytes) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """The digests before and after the node, level by level."""
    at = 0
    while at < len(witness):
        before, after = witness[at], witness[at + 1]
        at += 2
        run = [witness[at + i * DIGEST_BYTES : at + (i + 1) * DIGEST_BYTES] for i in range(before + after)]
        at += len(run) * DIGEST_BYTES
        yield run[:before], run[before:]


def folded(leaf: bytes, witness: bytes) -> bytes:
    """The root that follows from a leaf and its witness."""
    for before, after in siblings(witness):
        leaf = node_digest([*before, leaf, *after])
    return leaf


def proof_digest(witness: bytes) -> bytes:
    """SHA-256 of all siblings of a witness as hex text, from the leaf upwards."""
    return sha256(b"".join(d for run in siblings(witness) for side in run for d in side).hex().encode()).digest()


def verify_rows(manifest: DataFrame, leaf: str) -> DataFrame:
    """Fold the digests in column ``leaf`` up their witnesses: adds ``proof``, ``folded_root`` and ``verified``.

    A row is verified if its digest leads to the root that the manifest states.
    """
    schema = T.StructType([*manifest.schema.fields, T.StructField("proof", T.BinaryType()), T.StructField("folded_root", T.BinaryType())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, witnesses = batch.column(leaf).to_pylist(), batch.column("witness").to_pylist()
            proofs = pa.array(map(proof_digest, witnesses), pa.binary())
            roots = pa.array(map(folded, leaves, witnesses), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, proofs, roots], names=schema.names)

    return manifest.mapInArrow(fold, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
