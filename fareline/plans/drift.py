"""Compare raw monthly files with the month before, column by column."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.sketches import STEPS, quantile_sketch, sketch_quantile, sketch_values
from fareline.plans.tables import raw_trips
from fareline.sources.trips import TRIP_SCHEMA

COMPARED = [f.name for f in TRIP_SCHEMA.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType, T.LongType))]


def largest_gap(now: np.ndarray, now_share: float, before: np.ndarray, before_share: float) -> float:
    """The largest difference, over all v, between the shares of two months' rows with a value up to v.

    ``now`` and ``before`` hold values at even steps of rank, the shares say
    how many rows have a value at all.
    """
    at = np.concatenate([now, before])
    gaps = [0.0, now_share - before_share]
    for side in ("left", "right"):
        gaps.extend(np.searchsorted(now, at, side) / STEPS * now_share - np.searchsorted(before, at, side) / STEPS * before_share)
    return float(np.abs(gaps).max())


def column_profile(trips: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls, distinct values, median and values at even ranks of each column, per month; one pass over the trips.

    NaN counts as null, and -0 as 0.
    """
    tidy = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double") + 0.0) for c in columns}
    rows = trips.select("source_month", *(v.alias(c) for c, v in tidy.items()))
    sums = rows.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.struct(F.count(c).alias("n"), F.approx_count_distinct(c, 0.02).alias("distinct"), quantile_sketch(c).alias("sketch")).alias(c) for c in columns),
    )
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in columns)))
    profile = sums.select("source_month", "rows", each.alias("c")).select("source_month", "rows", "c.column_name", "c.s.*")
    return profile.select("*", sketch_quantile("sketch", "n", 0.5).alias("p50"), sketch_values("sketch", "n").alias("values")).drop("sketch")


def month_drift_report(spark: SparkSession, data_dir: str, most: float = 0.15) -> DataFrame:
    """Per month and column: nulls, distinct values, median, and how far the values moved since the month before.

    ``distance`` is the largest difference between the two months' shares of
    rows with a value up to any v; a column drifts where it is above ``most``.
    """
    profile = column_profile(raw_trips(spark, data_dir), COMPARED)
    month = F.to_date(F.concat("source_month", F.lit("-01")))
    before = F.lag(F.struct(F.col("source_month").alias("month"), "rows", "n", "values")).over(Window.partitionBy("column_name").orderBy("source_month"))
    pairs = profile.withColumn("before", before)
    pairs = pairs.withColumn("before", F.when(F.add_months(F.to_date(F.concat("before.month", F.lit("-01"))), 1) == month, F.col("before")))
    share, old_share = F.col("n") / F.col("rows"), F.col("before.n") / F.col("before.rows")

    @F.pandas_udf("double")
    def distance(now: pd.Series, share: pd.Series, old: pd.Series, old_share: pd.Series) -> pd.Series:
        none = np.zeros(0)
        pairs = zip(now, share, old, old_share)
        return pd.Series([None if pd.isna(t) else largest_gap(none if a is None else a, s, none if b is None else b, t) for a, s, b, t in pairs], dtype=float)

    moved = pairs.withColumn("distance", distance("values", share, "before.values", old_share))
    return moved.select(
        "source_month",
        "column_name",
        (100 * (F.col("rows") - F.col("n")) / F.col("rows")).alias("null_pct"),
        F.col("distinct").alias("distinct_values"),
        "p50",
        F.nanvl("distance", F.lit(None)).alias("distance"),
        F.coalesce(F.nanvl("distance", F.lit(None)) > most, F.lit(False)).alias("drifted"),
    )
