"""The Merkle manifest against a plain tree in Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fareline.llm import manifest


def hexed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return hexed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and every leaf's siblings."""
    level = [(d, [i]) for i, d in enumerate(leaves)]
    proofs: list[list[str]] = [[] for _ in leaves]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 8):
            run = level[i : i + 8]
            for digest, below in run:
                others = [d for d, b in run if b is not below]
                for leaf in below:
                    proofs[leaf] += others
            above.append((hexed(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        level = above
    return level[0][0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for key, group in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, plain_leaf(key, group), key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g]), plain_tree([r[2] for r in sorted(groups[g])])) for g in names}
    root, above = plain_tree([trees[g][1][0] for g in names])
    return [
        (row[3], row[2], trees[g][1][0], root, hexed(*proof, *above[i]))
        for i, g in enumerate(names)
        for row, proof in zip(trees[g][0], trees[g][1][1])
    ]


def built(spark, rows: list[tuple], levels: int = 4):
    table = spark.createDataFrame(rows, "key long, group string")
    found = F.when(F.col("key") % 3 == 0, manifest.leaf_digest(F.lit("other"))).otherwise(manifest.leaf_digest(F.col("key"), F.col("group")))
    leaves = table.select("key", "group", manifest.leaf_digest(F.col("key"), F.col("group")).alias("leaf"), found.alias("found"), F.lit(1).alias("witness"))
    return manifest.verify_rows(manifest.build_manifest(leaves, carry=["found"], levels=levels), "found")


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, levels):
    """Groups of one row up to several blocks; also null groups and keys, an empty group name and repeated rows."""
    rows = [(i, "long") for i in range(600)] + [(i, None) for i in range(9)] + [(5, "é"), (None, "z"), (7, "z"), (7, "z"), (1, "")]
    got = built(spark, rows, levels).collect()
    text = [(r["key"], r["leaf"].hex(), r["subroot"].hex(), r["root"].hex(), r["proof"].hex()) for r in got]
    assert sorted(text, key=str) == sorted(expected(rows), key=str)
    assert all(r["verified"] == (r["key"] is None or r["key"] % 3 != 0) for r in got)
    assert all((bytes(r["folded_root"]) == bytes(r["root"])) == r["verified"] for r in got)


def test_one_row_and_no_rows(spark):
    only = built(spark, [(1, "en")]).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"]
    assert only["proof"].hex() == hexed()
    assert built(spark, []).count() == 0
