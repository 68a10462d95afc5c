"""Quantile sketches that are stored, merged later and still answer for all rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Size of a sketch; ranks are off by about 0.2 % at most, also after merging.
SKETCH_SIZE = 2048
STEPS = 400


def quantile_sketch(c: str | Column) -> Column:
    """A sketch of the non-null values of column ``c``, as an aggregate."""
    return F.kll_sketch_agg_double((F.col(c) if isinstance(c, str) else c).cast("double"), SKETCH_SIZE)


def merged_sketch(sketch: str) -> Column:
    """The sketch of all values behind the sketches of a column, as an aggregate."""
    return F.kll_merge_agg_double(sketch, SKETCH_SIZE)


def sketch_values(sketch: str, n: str | Column) -> Column:
    """The values in the middle of ``STEPS`` equal parts of the ranks; NULL where the sketch has no values."""
    ranks = F.array(*(F.lit((i + 0.5) / STEPS) for i in range(STEPS)))
    return F.when((F.col(n) if isinstance(n, str) else n) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))


def sketch_quantile(sketch: str, n: str, q: float) -> Column:
    """A value whose rank among the ``n`` values is within 0.01 n of q (n - 1), or the nearest one of a few."""
    middle = (F.round(F.lit(q) * (F.col(n) - 1)) + 0.5) / F.greatest(F.col(n), F.lit(1))
    return F.get(sketch_values(sketch, n), F.least(F.floor(middle * STEPS), F.lit(STEPS - 1)).cast("int"))
