"""Place rows into training shards by weighted hash draws down a region, rack and shard tree.

At every level of the tree a row draws one hash number per child, scaled by
the child's weight, and goes down to the child with the best draw.  A draw
depends only on the row's key and the child's label, so a change of weights
inside one subtree moves rows only into or out of the children whose weight
changed, and a subtree added beside the others takes rows from all of them
in proportion while no row moves between the old ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources.files import cut_lineage

SLOT_CELLS = 1024


class Node(NamedTuple):
    """A region, rack or shard; ``shard`` is set on leaves only."""

    label: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def shard_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Node:
    """A tree of equal shards, numbered from 0: regions of ``racks`` racks of ``per_rack`` shards.

    Shards left over after the last full region stand in regions of their
    own.  A tree in use grows by ``add_shard``, which takes rows only into the
    new shard; a tree of more full regions would also move rows between the old ones.
    """
    size = racks * per_rack
    regions = []
    for r in range(shards // size):
        inside = []
        for k in range(racks):
            first = r * size + k * per_rack
            leaves = tuple(Node(f"shard-{s}", 1.0, shard=s) for s in range(first, first + per_rack))
            inside.append(Node(f"rack-{r}-{k}", float(per_rack), leaves))
        regions.append(Node(f"region-{r}", float(size), tuple(inside)))
    tree = Node("root", float(len(regions) * size), tuple(regions))
    for s in range(len(regions) * size, shards):
        tree = add_shard(tree, s)
    return tree


def add_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region and rack of its own."""
    leaf = Node(f"shard-{shard}", weight, shard=shard)
    region = Node(f"region-of-{shard}", weight, (Node(f"rack-of-{shard}", weight, (leaf,)),))
    return tree._replace(weight=tree.weight + weight, children=(*tree.children, region))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` draws in ``tree``; a null key draws like any other value."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])

    def draw(child: Node) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.label)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.log(unit) / F.lit(child.weight)

    best = F.array_max(F.array(*(F.struct(draw(c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(tree.children) if c.weight > 0)))["child"]
    branches = F.when(best == 0, shard_of(key, tree.children[0]))
    for i, child in enumerate(tree.children[1:], 1):
        branches = branches.when(best == i, shard_of(key, child))
    return branches


def with_slots(df: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard may hold a large part of all rows, so its rows are spread over
    hash cells: each cell is numbered on its own and starts where the cells
    before it end.  ``df`` must give the same rows each time it is read.
    """
    cells = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(SLOT_CELLS)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cells.groupBy(shard, "_cell")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(shard, "_cell").orderBy(*order))
    numbered = cells.withColumn("_place", within)
    return numbered.join(starts, [shard, "_cell"]).withColumn(slot, F.col("_start") + F.col("_place") - 1).drop("_cell", "_place", "_start")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard, slot in the shard, and the shard with one more in place, for every document.

    Reads ``doc_id`` and ``text`` and ignores other columns.  A null text has
    no bytes: size 1 and checksum 0, as an empty one.  Repeated rows keep a
    row each, in the same shard and in slots of their own.  An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shard_tree(shards)).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), add_shard(shard_tree(shards), shards)).cast("int").alias("grown_shard"),
    )
    slotted = with_slots(cut_lineage(placed, "shards"), "shard", ["doc_id", "text_crc32", "size"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
