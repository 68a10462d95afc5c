"""Exact, linearly interpolated quantiles per group, with memory bounded per task.

Spark's ``percentile`` keeps a value -> count map of a whole group in one
task; for a near-continuous measure (speeds) on a hot day or zone that map
grows with the rows.  Here the exact answer is found by narrowing instead:

1. ``bracket_aggregates`` (added to the caller's own aggregation, so no extra
   pass) takes each column's non-NULL count and a KLL sketch's values a few
   rank errors below and above every wanted quantile.
2. ``exact_quantiles`` joins each row to its group's brackets, counts the
   rows below each bracket and counts the rows inside it per distinct value.
   Only rows inside some bracket, a few in a hundred, are taken apart.
   Both are ordinary partial aggregations, so a hot group is split over
   many tasks before its exchange.
3. A window over the in-bracket distinct values only (about
   ``2 * margin * n / accuracy`` of them per group) turns the counts into
   exact ranks and picks the values at ranks floor(h) and ceil(h),
   h = q (n - 1).

The picked ranks (one row per group and quantile) are written to the shared
output folder; a group whose bracket missed a wanted rank (the sketch's
error bound makes this not expected) is then recomputed with ``percentile``
on that group alone, so results are exact in every case.  Only when some
group missed does the plan read the input a third time.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import null_if_nan
from fareline.operators.sketches import quantile_sketch
from fareline.sources.files import cut_lineage

# Each further search for a missed rank widens the bracket this many times.
WIDER = 16


def _bounds(qs: list[float], eps: float) -> list[float]:
    out: list[float] = []
    for q in qs:
        out += [max(0.0, q - eps), min(1.0, q + eps)]
    return out


def bracket_aggregates(columns: dict[str, list[float]], accuracy: int = 1000, margin: int = 4) -> list[Column]:
    """Aggregate expressions ``__n_<col>`` (non-NULL count) and ``__b_<col>`` (bracket values).

    ``__b_<col>`` holds, for the i-th wanted quantile q, the sketch's values
    at q - margin / accuracy and q + margin / accuracy (positions 2i, 2i + 1).
    The sketch leaves out NaN, so a bracket of all ranks, and that of a group
    with nothing else, goes from the least value to the greatest.
    """
    eps = margin / accuracy
    aggs = []
    for c, qs in columns.items():
        v = F.col(c).cast("double")
        aggs.append(F.count(v).alias(f"__n_{c}"))
        inner = F.kll_sketch_get_quantile_double(quantile_sketch(null_if_nan(v)), F.array(*map(F.lit, _bounds(qs, eps))))
        all_ranks = F.array(*[F.min(v), F.max(v)] * len(qs))
        aggs.append((all_ranks if eps >= 1 else F.when(F.count(null_if_nan(v)) > 0, inner).otherwise(all_ranks)).alias(f"__b_{c}"))
    return aggs


def quantile_name(c: str, i: int) -> str:
    """Name of the output column of the i-th wanted quantile of column ``c``."""
    return f"__q_{c}_{i}"


def exact_quantiles(
    df: DataFrame, keys: list[str], brackets: DataFrame, columns: dict[str, list[float]], margin: int = 4, accuracy: int = 1000
) -> DataFrame:
    """``keys`` and ``quantile_name(c, i)`` per wanted quantile, one row per group.

    ``brackets`` is the caller's aggregation of ``df`` by ``keys`` carrying
    ``bracket_aggregates(columns)``; keys must not be NULL.  A quantile of a
    column with no non-NULL value in the group is NULL, and a group with no
    non-NULL value in any column has no row (join to it with a left join).
    """
    specs = [(c, i, q) for c, qs in columns.items() for i, q in enumerate(qs)]
    group = list(keys) or ["__all"]
    if not keys:
        df = df.withColumn("__all", F.lit(0))
        brackets = brackets.withColumn("__all", F.lit(0))
    meta = brackets.select(*group, *[F.col(f"__n_{c}") for c in columns], *[F.col(f"__b_{c}") for c in columns])

    # (j, h, side, v, cnt) per wanted quantile j: side 0 has the number of values below the
    # bracket, side 1 that of each value inside it.
    rows = df.select(*group, *[F.col(c).cast("double").alias(f"__v_{c}") for c in columns]).join(meta, on=group, how="inner")
    below, within, items, firsts = [], [], [], []
    for j, (c, i, q) in enumerate(specs):
        v, b = F.col(f"__v_{c}"), F.col(f"__b_{c}")
        lo, hi = b[2 * i], b[2 * i + 1]
        h = (F.lit(q) * (F.col(f"__n_{c}") - 1)).alias("h")
        below.append(F.count_if(v < lo).alias(f"__below_{j}"))
        within.append((v >= lo) & (v <= hi))
        items.append(F.when(within[-1], F.struct(F.lit(j).alias("j"), h, v.alias("v"))))
        firsts.append(F.when(F.col(f"__n_{c}") > 0, F.struct(F.lit(j).alias("j"), h, F.col(f"__below_{j}").alias("cnt"))))
    inside = rows.where(reduce(or_, within)).select(*group, F.explode(F.array_compact(F.array(*items))).alias("__s"))
    # h depends on (group, j) only, so grouping by it too keeps the groups.
    inside = inside.select(*group, "__s.j", "__s.h", "__s.v").groupBy(*group, "j", "h", "v").agg(F.count(F.lit(1)).alias("cnt"))
    under = rows.groupBy(*group).agg(*below, *(F.max(f"__n_{c}").alias(f"__n_{c}") for c in columns))
    under = under.select(*group, F.explode(F.array_compact(F.array(*firsts))).alias("__s")).select(*group, "__s.j", "__s.h", "__s.cnt")
    counts = under.select(*group, "j", "h", F.lit(0).alias("side"), F.lit(None).cast("double").alias("v"), "cnt").unionByName(
        inside.withColumn("side", F.lit(1))
    )

    # Exact ranks of the inside values: cum - cnt <= r < cum holds the value of rank r.
    order = Window.partitionBy(*group, "j").orderBy("side", "v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("cum", F.sum("cnt").over(order))
    prev = F.col("cum") - F.col("cnt")

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("side") == 1) & (prev <= rank) & (F.col("cum") > rank), F.col("v")))

    h = F.col("h")
    picked = ranked.groupBy(*group, "j", "h").agg(at(F.floor(h)).alias("lo_v"), at(F.ceil(h)).alias("hi_v"))
    frac = h - F.floor(h)
    value = F.when(frac == 0, F.col("lo_v")).otherwise((1 - frac) * F.col("lo_v") + frac * F.col("hi_v"))
    picked = cut_lineage(picked.select(*group, "j", "h", "lo_v", "hi_v"), "quantile-ranks")
    found = picked.where(F.col("lo_v").isNotNull() & F.col("hi_v").isNotNull()).select(*group, "j", value.alias("value"))
    both = found.withColumn("__fix", F.lit(0))

    # Every (group, j) with a value has a row here; a bracket that missed its rank leaves
    # lo_v or hi_v NULL, and those groups alone are searched again with a wider bracket,
    # which takes in all their values at last.
    bad = picked.where(F.col("lo_v").isNull() | F.col("hi_v").isNull()).select(*group).distinct()
    if not bad.isEmpty():
        again, wider = df.join(bad, on=group, how="left_semi"), min(accuracy, margin * WIDER)
        sketch = cut_lineage(again.groupBy(*group).agg(*bracket_aggregates(columns, accuracy, wider)), "wider-brackets")
        fixed = exact_quantiles(again, group, sketch, columns, wider, accuracy)
        values = [F.struct(F.lit(j).alias("j"), F.col(quantile_name(c, i)).alias("value")) for j, (c, i, _) in enumerate(specs)]
        fixed = fixed.select(*group, F.explode(F.array(*values)).alias("__f")).select(*group, "__f.j", "__f.value")
        # Fallback values win: a fixed group's found values are only partial.
        both = both.unionByName(fixed.withColumn("__fix", F.lit(1)))

    def pick(j: int) -> Column:
        mine = F.col("j") == j
        return F.max_by(F.when(mine, F.col("value")), F.when(mine, F.col("__fix")))

    wide = both.groupBy(*group).agg(*[pick(j).alias(quantile_name(c, i)) for j, (c, i, _) in enumerate(specs)])
    return wide.drop("__all") if not keys else wide
