"""Chart-ready views over KPI tables: Pareto, pivots, matrices, distributions.

All inputs here are KPI tables (days, zones, weekday-hour slots), whose size
follows the calendar and the zone list rather than the trip count.  The
Pareto ranking is one ordered window over the zone totals (one row per zone).
The distribution views first checkpoint their (small) input values, so the
range and bandwidth statistics do not re-run the pipeline behind them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources.files import cut_lineage
from fareline.sources.zones import with_zone_names


def pareto(
    counts: DataFrame,
    key: str,
    value: str = "trips",
    zones: DataFrame | None = None,
    top_n: int | None = None,
) -> DataFrame:
    """Rank ``key`` by ``value`` descending (ties by key ascending) with cumulative percent.

    ``counts`` holds one row per key (a zone list), so the ranking and the
    total run as windows over that small table.  ``cumulative_pct`` is the running sum
    up to the rank over the total of all keys, so it stays relative to all
    keys when ``top_n`` keeps only the first ranks.  With ``zones`` the zone
    name is added as ``zone_name``.
    """
    order = Window.orderBy(F.desc(value), F.asc(key))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(value).over(Window.partitionBy())
    ranked = counts.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col(key),
        F.col(value),
        (F.sum(value).over(running) / total * 100.0).alias("cumulative_pct"),
    )
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= top_n)
    if zones is not None:
        ranked = with_zone_names(ranked, zones, key).select("rank", key, value, "cumulative_pct", "zone_name")
    return ranked


def week_matrix(kpi_hourly: DataFrame, value, out_type: str = "double") -> DataFrame:
    """A weekday-by-hour matrix: one row per ``dow`` with its ``day`` label, columns h00..h23.

    ``value`` is a column name or expression over the weekday-hour table; a
    slot without a row is NULL.  Rows are ordered by weekday, Monday first.
    """
    v = F.col(value) if isinstance(value, str) else value
    hours = list(range(24))
    wide = (
        kpi_hourly.select("dow", "day", "hour", v.cast(out_type).alias("__v"))
        .groupBy("dow", "day")
        .pivot("hour", hours)
        .agg(F.first("__v"))
    )
    return wide.select(
        F.col("dow").cast("int").alias("dow"),
        "day",
        *[F.col(str(h)).cast(out_type).alias(f"h{h:02d}") for h in hours],
    ).orderBy("dow")


def labelled_pivot(df: DataFrame, index: str, column: str, value: str, labels: dict) -> DataFrame:
    """Sum ``value`` per ``index`` and ``column``, one output column per label of ``labels``.

    ``labels`` maps codes of ``column`` to output column names, in output
    order; cells without rows are NULL.
    """
    names = list(labels.values())
    code_to_name = F.create_map(*[x for k, n in labels.items() for x in (F.lit(k), F.lit(n))])
    tagged = df.withColumn("__label", F.try_element_at(code_to_name, F.col(column)))
    wide = tagged.where(F.col("__label").isNotNull()).groupBy(index).pivot("__label", names).agg(F.sum(value))
    return wide.select(index, *[F.col(n).cast("double").alias(n) for n in names])


def histogram(df: DataFrame, col: str, bins: int = 36) -> DataFrame:
    """Density histogram of ``col`` in ``bins`` equal bins from min to max (last bin closed).

    Bin edges are ``min + i * (max - min) / bins``; a value sitting on an
    inner edge belongs to the bin that starts there.  When min = max the
    range is widened to min - 0.5 .. max + 0.5.  Every bin has a row, empty
    ones with count 0; density = count / (n * width).
    """
    spark = df.sparkSession
    vals = cut_lineage(df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v")))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo0, hi0 = stats.select("lo").scalar(), stats.select("hi").scalar()
    same = lo0 == hi0
    lo = F.when(same, lo0 - 0.5).otherwise(lo0)
    hi = F.when(same, hi0 + 0.5).otherwise(hi0)
    n = stats.select("n").scalar()
    step = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= F.lit(bins), hi).otherwise(i * step + lo)

    guess = F.least(F.floor((F.col("v") - lo) * (F.lit(float(bins)) / (hi - lo))), F.lit(bins - 1)).cast("int")
    idx = (
        F.when(F.col("v") < edge(F.col("__g")), F.col("__g") - 1)
        .when((F.col("v") >= edge(F.col("__g") + 1)) & (F.col("__g") != bins - 1), F.col("__g") + 1)
        .otherwise(F.col("__g"))
    )
    counts = (
        vals.withColumn("__g", guess)
        .select((idx + 1).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (
        spine.join(counts, "bin", "left")
        .select(
            b,
            edge(b - 1).alias("bin_start"),
            edge(b).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .withColumn("density", F.col("count") / (n * step))
        .orderBy("bin")
    )


def gaussian_kde(df: DataFrame, col: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of ``col`` on ``points`` evenly spaced x values.

    Bandwidth h = sample standard deviation * n^(-1/5); the grid runs from
    min - cut*h to max + cut*h, both ends included.  Each value adds its
    kernel to every grid point (a fixed fan-out of ``points``) and the
    contributions are summed with a partial aggregation, so no pairing of
    values with each other or with a materialised grid is needed.
    """
    spark = df.sparkSession
    vals = cut_lineage(df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v")))
    stats = vals.agg(
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("sd"),
    )
    n = stats.select("n").scalar()
    h = stats.select("sd").scalar() * F.pow(n.cast("double"), F.lit(-0.2))
    start = stats.select("lo").scalar() - cut * h
    stop = stats.select("hi").scalar() + cut * h
    step = (stop - start) / F.lit(float(points - 1))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi)) / h
    grid_x = F.when(F.col("point") == points - 1, stop).otherwise(F.col("point") * step + start)
    contrib = (
        vals.select("v", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn("x", grid_x)
        .withColumn("k", F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / h, 2)))
        .groupBy("point")
        .agg(F.sum("k").alias("ksum"))
    )
    spine = spark.range(points).select(F.col("id").cast("int").alias("point"))
    return (
        spine.join(contrib, "point", "left")
        .select(
            F.col("point").cast("int").alias("point"),
            grid_x.alias("x"),
            (F.coalesce(F.col("ksum"), F.lit(0.0)) * norm / n).alias("density"),
        )
        .orderBy("point")
    )
