"""KPI tables over clean trips.

One measure set serves every grouping (``kpi``).  Quantiles are exact and
linearly interpolated by default, found by narrowing a sketch's bracket
(``fareline.operators.quantiles``) so that no task holds a whole group's
values, however hot the group or continuous the measure.  ``approx=True``
skips the narrowing passes and reads a ``percentile_approx`` sketch, by one
formula for groups of every size.

Weekly and weekday-by-hour tables are built the way the monthly files were
merged: measures per (month, key) part first, then sums of additive measures
and unweighted means of medians, percentiles and means (``kpi_merged``).
``exact=True`` computes them directly over all trips of the key instead.

Shares of the year are sums over the (small) KPI table itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import DOW_LABELS, label
from fareline.operators.quantiles import bracket_aggregates, exact_quantiles, quantile_name
from fareline.sources.files import cut_lineage

# Measure columns of a KPI table, in output order.
MEASURES = [
    "trips",
    "duration_p50",
    "duration_p95",
    "duration_mean",
    "speed_p50",
    "speed_mean",
    "total_money",
    "passenger_mean",
    "passenger_sum",
    "distance_sum",
    "distance_p50",
    "distance_mean",
]

# Measure columns of a merged (weekly, weekday-by-hour) table, in output order.
MERGED_MEASURES = [
    "trips",
    "total_money",
    "passenger_sum",
    "distance_sum",
    "duration_p50",
    "duration_p95",
    "duration_mean",
    "speed_p50",
    "speed_mean",
    "distance_p50",
]

_ADDITIVE = {"trips", "total_money", "passenger_sum", "distance_sum"}

# Quantiles of the KPI tables: column -> wanted quantiles, and the measure each one fills.
QUANTILES = {"trip_duration": [0.5, 0.95], "avg_speed": [0.5], "trip_distance": [0.5]}
QUANTILE_MEASURES = {
    "duration_p50": ("trip_duration", 0),
    "duration_p95": ("trip_duration", 1),
    "speed_p50": ("avg_speed", 0),
    "distance_p50": ("trip_distance", 0),
}

# Columns of clean trips that the KPI tables read.
KPI_INPUT_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "trip_duration",
    "avg_speed",
    "total_amount",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
]


#: Ranks of the approximate quantiles' sketch, as steps from 0 to 1.
SKETCH_STEPS = 200


def _quantiles(c: str, qs: list[float], accuracy: int) -> Column:
    """Approximate quantiles of column ``c`` as an array aggregate, by one formula for every group size.

    A sketch gives the values at ``SKETCH_STEPS`` even steps of rank.  For a
    quantile q of n values the one nearest to the middle of rank
    round(q (n - 1)) is taken, so its rank is within 0.01 n of the exact one,
    and in small groups it is the nearest value there is.
    """
    values = F.percentile_approx(F.col(c), [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)], accuracy)
    n = F.count(F.col(c))
    steps = [F.round((F.round(F.lit(q) * (n - 1)) + 0.5) / F.greatest(n, F.lit(1)) * SKETCH_STEPS).cast("int") for q in qs]
    return F.when(n > 0, F.array(*(F.get(values, step) for step in steps)))


def kpi_measures(accuracy: int = 10000, with_quantiles: bool = True) -> list[Column]:
    """Aggregate expressions of the twelve KPI measures.

    ``trips`` counts rows with a vendor; sums run in double precision; means
    and quantiles skip NULLs.  Each quantile is a value of the group whose
    rank is within 0.01 n of the exact rank (see ``_quantiles``).  Without
    ``with_quantiles`` the four quantile measures are left out (exact ones
    come from ``exact_quantiles``).
    """
    def q(c: str, qs: list[float]) -> Column:
        return _quantiles(c, qs, accuracy)

    out = [
        F.count(F.col("VendorID")).alias("trips"),
        F.avg("trip_duration").alias("duration_mean"),
        F.avg("avg_speed").alias("speed_mean"),
        F.sum(F.col("total_amount").cast("double")).alias("total_money"),
        F.avg("passenger_count").alias("passenger_mean"),
        F.sum(F.col("passenger_count").cast("double")).alias("passenger_sum"),
        F.sum("trip_distance").alias("distance_sum"),
        F.avg("trip_distance").alias("distance_mean"),
    ]
    if with_quantiles:
        out += [
            q("trip_duration", [0.5, 0.95]).alias("__dur_q"),
            q("avg_speed", [0.5])[0].alias("speed_p50"),
            q("trip_distance", [0.5])[0].alias("distance_p50"),
        ]
    return out


def _not_null(keys: list[str]) -> Column | None:
    if not keys:
        return None
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def kpi(
    df: DataFrame, keys: list[str], approx: bool = False, accuracy: int = 10000, quantiles: bool = True
) -> DataFrame:
    """Twelve measures per group of ``keys``; rows with a NULL key are left out.

    ``quantiles=False`` leaves out the four quantile measures, and so their
    extra pass, for callers that read only counts, sums and means.

    Exact quantiles add a pass that narrows each quantile to a sketch's
    bracket (``exact_quantiles``); it runs when the table is built and
    writes two small tables (one row per group, and per group and
    quantile) to the shared output folder.  With ``approx`` the quantiles
    come from a fixed-size sketch in the same single aggregation.
    Either way no task buffers all the values of a group.
    """
    cond = _not_null(keys)
    src = df.where(cond) if cond is not None else df
    if not quantiles:
        g = src.groupBy(*keys).agg(*kpi_measures(with_quantiles=False))
        return g.select(*keys, *[m for m in MEASURES if m not in QUANTILE_MEASURES])
    if approx:
        g = src.groupBy(*keys).agg(*kpi_measures(accuracy))
        dur = {"duration_p50": F.col("__dur_q")[0], "duration_p95": F.col("__dur_q")[1]}
        return g.select(*keys, *[dur[m].alias(m) if m in dur else F.col(m) for m in MEASURES])
    by = keys or ["__all"]
    if not keys:
        src = src.withColumn("__all", F.lit(0))
    # Written once: the measures and the brackets are then read by the narrowing and the final join.
    g = cut_lineage(
        src.groupBy(*by).agg(*kpi_measures(with_quantiles=False), *bracket_aggregates(QUANTILES)),
        "kpi-groups",
    )
    qt = exact_quantiles(src, by, g, QUANTILES)
    quantiles = {m: F.col(quantile_name(c, i)).alias(m) for m, (c, i) in QUANTILE_MEASURES.items()}
    return g.join(qt, on=by, how="left").select(*keys, *[quantiles.get(m, F.col(m)) for m in MEASURES])


def kpi_merged(
    df: DataFrame,
    keys: list[str],
    part: str = "month",
    exact: bool = False,
    approx: bool = False,
    accuracy: int = 10000,
    quantiles: bool = True,
) -> DataFrame:
    """Ten measures per ``keys``, merged from parts as monthly files were.

    Default: measures per (``part``, keys) first, then sums of trips, money,
    passengers and distance, and unweighted means of the parts' medians,
    percentiles and means.  ``exact=True`` aggregates all trips of each key
    at once.  ``quantiles=False`` leaves out the quantile measures.
    """
    wanted = [m for m in MERGED_MEASURES if quantiles or m not in QUANTILE_MEASURES]
    if exact:
        return kpi(df, keys, approx, accuracy, quantiles).select(*keys, *wanted)
    parts = kpi(df, [part] + keys, approx, accuracy, quantiles)
    aggs = [(F.sum(m) if m in _ADDITIVE else F.avg(m)).alias(m) for m in wanted]
    return parts.groupBy(*keys).agg(*aggs)


def with_day_label(df: DataFrame, dow: str = "dow") -> DataFrame:
    """Add the weekday label ``day`` (Mon..Sun for dow 0..6)."""
    return df.withColumn("day", label(dow, DOW_LABELS))


def year_totals(kpi_table: DataFrame) -> DataFrame:
    """One row: total trips and money over a KPI table that partitions the year."""
    return kpi_table.agg(
        F.sum("trips").alias("__year_trips"),
        F.sum("total_money").alias("__year_money"),
    )


def with_shares(kpi_table: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add ``trip_pct`` and ``money_pct``: unrounded percent of the year's totals.

    By default the totals are sums over ``kpi_table`` itself, taken with a
    window over the whole table: KPI tables hold one row per day, week, zone
    or slot (their size follows the calendar and the zone list, not the
    trips), so this costs one small exchange and no second pass over the
    trips.  A one-row ``totals`` frame (``year_totals``) may be given
    instead, e.g. the monthly table's totals for all eight tables.
    """
    cols = kpi_table.columns
    if totals is None:
        everything = Window.partitionBy()
        year_trips = F.sum("trips").over(everything)
        year_money = F.sum("total_money").over(everything)
    else:
        both = totals.select(F.struct("__year_trips", "__year_money")).scalar()
        year_trips, year_money = both["__year_trips"], both["__year_money"]
    return kpi_table.select(
        *cols,
        (F.try_divide(F.col("trips"), year_trips) * 100.0).alias("trip_pct"),
        (F.try_divide(F.col("total_money"), year_money) * 100.0).alias("money_pct"),
    )


def hourly_series(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trips, mean speed, money and distance per (keys, date, hour); empty hours have no row.

    Input needs the calendar keys ``date`` and ``hour``.
    """
    keys = list(keys or [])
    by = keys + ["date", "hour"]
    cond = _not_null(by)
    return (
        df.where(cond)
        .groupBy(*by)
        .agg(
            F.count(F.col("VendorID")).alias("trips"),
            F.avg("avg_speed").alias("speed_mean"),
            F.sum(F.col("total_amount").cast("double")).alias("total_money"),
            F.sum("trip_distance").alias("distance_sum"),
        )
    )
