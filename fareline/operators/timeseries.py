"""Daily series: gap-free calendars, forward fill, circular lag, holidays, model features.

A series is ``(keys..., date, value)``; ``keys=[]`` is one city-wide series.
Every step partitions by the series keys, so many series (zones, vendors)
run side by side; one series is bounded by its calendar length, not by the
number of trips behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Names of the linear model's features, in design order.
DAY_FEATURES = [f"day_{d}" for d in range(7)]
MONTH_FEATURES = [f"month_{m}" for m in range(1, 13)]
FEATURES = ["is_holiday"] + DAY_FEATURES + MONTH_FEATURES + ["lag_7"]


def _fixed_date(d: Column, month: int, day: int) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day)


def _observed_fixed(d: Column, month: int, day: int, from_year: int | None = None) -> Column:
    """True on the observed day of a fixed-date holiday (Saturday -> Friday, Sunday -> Monday)."""
    wd = F.weekday(d)

    def on(x: Column) -> Column:
        hit = _fixed_date(x, month, day)
        if from_year is not None:
            hit = hit & (F.year(x) >= from_year)
        return hit

    return (on(d) & (wd <= 4)) | ((wd == 4) & on(F.date_add(d, 1))) | ((wd == 0) & on(F.date_sub(d, 1)))


def _nth_weekday(d: Column, month: int, weekday: int, first_day: int, last_day: int) -> Column:
    dom = F.dayofmonth(d)
    return (F.month(d) == month) & (F.weekday(d) == weekday) & (dom >= first_day) & (dom <= last_day)


def is_us_federal_holiday(d: Column) -> Column:
    """True on observed US federal holidays.

    Fixed dates, moved to Friday from a Saturday and to Monday from a Sunday:
    1 January, 19 June (from 2021), 4 July, 11 November, 25 December.
    Floating: third Monday of January (from 1986), third Monday of February,
    last Monday of May, first Monday of September, second Monday of October,
    fourth Thursday of November.
    """
    fixed = (
        _observed_fixed(d, 1, 1)
        | _observed_fixed(d, 6, 19, from_year=2021)
        | _observed_fixed(d, 7, 4)
        | _observed_fixed(d, 11, 11)
        | _observed_fixed(d, 12, 25)
    )
    floating = (
        (_nth_weekday(d, 1, 0, 15, 21) & (F.year(d) >= 1986))
        | _nth_weekday(d, 2, 0, 15, 21)
        | _nth_weekday(d, 5, 0, 25, 31)
        | _nth_weekday(d, 9, 0, 1, 7)
        | _nth_weekday(d, 10, 0, 8, 14)
        | _nth_weekday(d, 11, 3, 22, 28)
    )
    return fixed | floating


def holiday_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Observed US federal holiday dates between ``start`` and ``end`` (inclusive)."""
    spine = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    return spine.where(is_us_federal_holiday(F.col("date")))


def densify(df: DataFrame, keys: list[str], value: str, date: str = "date") -> DataFrame:
    """One row per calendar day from each series' first to last date.

    Adds ``position`` (days since the series' first date, from 0); the
    value is NULL on inserted days.  One aggregate per series gathers its
    first and last date and a day -> value map (one entry per day with data,
    so bounded by the calendar, not by trips); the spine is exploded from
    that row and looked up in the map.  The output stays partitioned by the
    series keys, which the forward-fill window reuses.
    """
    per_series = df.groupBy(*keys).agg(
        F.min(date).alias("__first"),
        F.max(date).alias("__last"),
        F.map_from_entries(F.collect_list(F.struct(F.col(date), F.col(value)))).alias("__values"),
    )
    spine = per_series.select(*keys, "__first", "__values", F.explode(F.sequence("__first", "__last")).alias(date))
    return spine.select(
        *keys,
        date,
        F.datediff(F.col(date), F.col("__first")).cast("int").alias("position"),
        F.try_element_at(F.col("__values"), F.col(date)).alias(value),
    )


def forward_fill(df: DataFrame, keys: list[str], value: str, out: str, order: str = "position") -> DataFrame:
    """``out`` = ``value``, or the latest earlier non-null value; leading gaps stay NULL."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(F.col(value), ignorenulls=True).over(w))


def circular_lag(df: DataFrame, keys: list[str], value: str, k: int = 7, out: str = "lag_7") -> DataFrame:
    """``out`` = value k positions earlier; the first k positions wrap to the series' end.

    Position p < k takes the value at position n - k + p.  Done as one
    equi-join on (keys, source position), with n from a per-series count
    (a scalar subquery for a single series).
    """
    if keys:
        src = df.join(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")), on=keys, how="inner")
    else:
        src = df.withColumn("__n", df.select(F.count(F.lit(1))).scalar())
    src = src.withColumn(
        "__src", F.when(F.col("position") >= k, F.col("position") - k).otherwise(F.col("__n") - k + F.col("position"))
    )
    lagged = df.select(*keys, F.col("position").alias("__src"), F.col(value).alias(out))
    return src.join(lagged, on=keys + ["__src"], how="left").drop("__src", "__n")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Holiday, weekday and month indicators of date ``d`` as integer columns."""
    cols = {"is_holiday": is_us_federal_holiday(d).cast("int")}
    for i in range(7):
        cols[f"day_{i}"] = (F.weekday(d) == i).cast("int")
    for m in range(1, 13):
        cols[f"month_{m}"] = (F.month(d) == m).cast("int")
    return cols


def feature_matrix(filled: DataFrame, keys: list[str], value: str = "trips") -> DataFrame:
    """Training rows: 20 calendar indicators, circular ``lag_7`` and ``target`` per day."""
    lagged = circular_lag(filled, keys, value, 7, "lag_7")
    return lagged.select(
        *keys,
        "date",
        *[c.alias(n) for n, c in calendar_columns(F.col("date")).items()],
        F.col("lag_7").cast("double").alias("lag_7"),
        F.col(value).cast("double").alias("target"),
    )
