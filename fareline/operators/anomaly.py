"""Seasonal z-score anomaly detection over hourly series.

Each value is scored against all rows of its own (keys, weekday, hour) slot,
its own row included: z = (value - slot mean) / slot sample deviation, and
0 when the deviation is 0 or undefined.  Slots are small (one row per week
of the year), and the window is partitioned by the slot, so the work spreads
over slots and series keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import safe_ratio

# Output columns of the anomaly report, after any series keys.
REPORT_COLUMNS = [
    "date",
    "dow",
    "hour",
    "trips",
    "speed_mean",
    "revenue_per_mile",
    "z_trips",
    "z_speed",
    "z_rev_mile",
    "anomaly_type",
]

# Scored measure -> z-score column.
ZSCORE_COLUMNS = {"trips": "z_trips", "speed_mean": "z_speed", "revenue_per_mile": "z_rev_mile"}


def with_revenue_per_mile(df: DataFrame) -> DataFrame:
    """``total_money / distance_sum``, 0 where infinite or undefined."""
    return df.withColumn("revenue_per_mile", safe_ratio("total_money", "distance_sum", 0.0))


def zscore(value: Column, slot: Window) -> Column:
    """Z-score of ``value`` within its window ``slot``; 0 for a zero or undefined deviation."""
    sd = F.stddev_samp(value).over(slot)
    flat = sd.isNull() | (sd == 0) | (F.min(value).over(slot) == F.max(value).over(slot))
    return F.when(flat, F.lit(0.0)).otherwise((value - F.avg(value).over(slot)) / sd)


def zscores(df: DataFrame, by: list[str], columns: dict[str, str] | None = None) -> DataFrame:
    """Add one z-score column per measure, within groups of ``by``."""
    columns = columns or ZSCORE_COLUMNS
    slot = Window.partitionBy(*by)
    return df.withColumns({out: zscore(F.col(c).cast("double"), slot) for c, out in columns.items()})


def seasonal_scores(hourly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hourly rows with ``dow``, revenue per mile and z-scores within (keys, dow, hour)."""
    keys = list(keys or [])
    scored = with_revenue_per_mile(hourly.withColumn("dow", F.weekday("date")))
    return zscores(scored, keys + ["dow", "hour"])


def flag_anomalies(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Volume: |z_trips| > t; congestion: z_speed < -t; price: z_rev_mile > t (all strict)."""
    t = float(threshold)
    return df.withColumns(
        {
            "anomaly_volume": F.coalesce(F.abs(F.col("z_trips")) > t, F.lit(False)),
            "anomaly_congestion": F.coalesce(F.col("z_speed") < -t, F.lit(False)),
            "anomaly_price": F.coalesce(F.col("z_rev_mile") > t, F.lit(False)),
        }
    )


def label_anomalies(df: DataFrame) -> DataFrame:
    """``anomaly_type``: the reasons joined by ', ' in a fixed order, or 'Normal'."""
    vol = F.col("anomaly_volume")
    reasons = F.concat_ws(
        ", ",
        F.when(vol & (F.col("z_trips") > 0), F.lit("High Demand")),
        F.when(vol & ~(F.col("z_trips") > 0), F.lit("Low Demand")),
        F.when(F.col("anomaly_congestion"), F.lit("Traffic Jam")),
        F.when(F.col("anomaly_price"), F.lit("High Price")),
    )
    return df.withColumn("anomaly_type", F.coalesce(F.nullif(reasons, F.lit("")), F.lit("Normal")))


def anomaly_labels(hourly: DataFrame, keys: list[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """Every hourly row with its z-scores, three flags and label (Normal included)."""
    return label_anomalies(flag_anomalies(seasonal_scores(hourly, keys), threshold))


def anomaly_report(hourly: DataFrame, keys: list[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """Hours with at least one anomaly label, with their measures and z-scores."""
    keys = list(keys or [])
    labelled = anomaly_labels(hourly, keys, threshold)
    return labelled.where(F.col("anomaly_type") != "Normal").select(*keys, *REPORT_COLUMNS)


def clock_hours(spark: SparkSession, months: list[str]) -> DataFrame:
    """(date, hour) for every clock hour of the months (``yyyy-MM``)."""
    starts = spark.createDataFrame([(f"{m}-01",) for m in months], "start string").select(F.col("start").cast("date"))
    days = starts.select(F.explode(F.sequence("start", F.last_day("start"))).alias("date"))
    return days.select("date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).distinct()


def alerts(hours: DataFrame, new: DataFrame, history: DataFrame, threshold: float = 3.0) -> DataFrame:
    """New hours that depart from the history of their weekday and hour.

    ``new`` and ``history`` are hourly series.  An hour of ``hours`` that
    ``new`` lacks has no trips, and no speed or revenue per mile.  New hours
    are never part of the history they are scored against.
    """
    def measured(df: DataFrame) -> DataFrame:
        return with_revenue_per_mile(df).withColumn("dow", F.weekday("date"))

    stats = []
    for c, out in ZSCORE_COLUMNS.items():
        sd = F.when(F.min(c) < F.max(c), F.stddev_samp(c))
        stats += [F.avg(c).alias(f"{out}_mean"), sd.alias(f"{out}_sd")]
    slots = measured(history).groupBy("dow", "hour").agg(*stats)
    seen = measured(new).select("date", "hour", "trips", "speed_mean", "revenue_per_mile")
    rows = hours.join(seen, ["date", "hour"], "left").withColumns({"dow": F.weekday("date"), "trips": F.coalesce("trips", F.lit(0))})
    z = {out: F.coalesce(F.try_divide(F.col(c) - F.col(f"{out}_mean"), F.col(f"{out}_sd")), F.lit(0.0)) for c, out in ZSCORE_COLUMNS.items()}
    scored = rows.join(slots, ["dow", "hour"], "left").withColumns(z)
    return label_anomalies(flag_anomalies(scored, threshold)).where("anomaly_type <> 'Normal'").select(*REPORT_COLUMNS)
