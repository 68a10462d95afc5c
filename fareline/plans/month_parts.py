"""KPI tables kept up to date month by month, without reading the other months' trips again.

For every month, the sums, counts and quantile sketches of each hour of the
week and of each week are stored.  A re-issued month replaces its own parts
only; the tables follow from the parts of all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import calendar_keys
from fareline.operators.kpi import MERGED_MEASURES, with_day_label, with_shares
from fareline.operators.quality import clean
from fareline.operators.sketches import merged_sketch, quantile_sketch, sketch_quantile
from fareline.plans.tables import DEFAULT_YEAR, year_raw_trips
from fareline.sources.files import write_report_csv

TABLES = {"kpi_hourly": {"dow": "int", "hour": "int"}, "kpi_weekly": {"week_start": "date"}}
SKETCHED = {"duration": "trip_duration", "speed": "avg_speed", "distance": "trip_distance"}
SUMS = {"total_money": "total_amount", "passenger_sum": "passenger_count", **{f"{name}_sum": c for name, c in SKETCHED.items()}}


def month_parts(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Sums, counts and sketches of clean trips per file month and ``keys``."""
    return trips.groupBy("source_month", *keys).agg(
        F.count("VendorID").alias("trips"),
        *(F.sum(F.col(c).cast("double")).alias(name) for name, c in SUMS.items()),
        *(F.count(c).alias(f"{name}_n") for name, c in SKETCHED.items()),
        *(quantile_sketch(c).alias(f"{name}_sketch") for name, c in SKETCHED.items()),
    )


def parts_path(out_dir: str, table: str) -> str:
    return f"{out_dir}/{table}_parts"


def store_parts(raw: DataFrame, months: list[str], out_dir: str) -> None:
    """Clean the raw trips of ``months`` and replace these months' parts.

    Each month has a folder of its own, which a stopped run leaves as it was
    or replaced as a whole.  A month without a clean trip has an empty one.
    """
    trips = calendar_keys(clean(raw)).select("source_month", "VendorID", *SUMS.values(), "dow", "hour", "week_start").persist()
    try:
        for table, keys in TABLES.items():
            parts = month_parts(trips, list(keys)).persist()
            for month in months:
                own = parts.where(F.col("source_month") == month).drop("source_month").coalesce(1)  # a row per slot or week
                own.write.mode("overwrite").parquet(f"{parts_path(out_dir, table)}/source_month={month}")
            parts.unpersist()
    finally:
        trips.unpersist()


def merged_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The KPI table that follows from the stored parts; quantiles are within 0.01 n ranks, all else is exact."""
    keys = TABLES[table]
    numbers = ["trips", *(f"{name}_n" for name in SKETCHED)]
    fields = [f"{k} {kind}" for k, kind in keys.items()] + [f"{n} long" for n in numbers] + [f"{s} double" for s in SUMS] + [f"{name}_sketch binary" for name in SKETCHED]
    parts = spark.read.schema(", ".join([*fields, "source_month string"])).parquet(parts_path(out_dir, table))
    merged = parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in [*numbers, *SUMS]), *(merged_sketch(f"{name}_sketch").alias(f"{name}_sketch") for name in SKETCHED))
    quantiles = {"duration_p50": ("duration", 0.5), "duration_p95": ("duration", 0.95), "speed_p50": ("speed", 0.5), "distance_p50": ("distance", 0.5)}
    measures = {m: sketch_quantile(f"{name}_sketch", f"{name}_n", q) for m, (name, q) in quantiles.items()}
    measures |= {f"{name}_mean": F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_n")) for name in ("duration", "speed")}
    result = merged.select(*keys, *(measures.get(m, F.col(m)).alias(m) for m in MERGED_MEASURES))
    return with_shares(with_day_label(result) if "dow" in keys else result)


def publish_tables(spark: SparkSession, out_dir: str) -> None:
    """Replace ``<out_dir>/kpi_hourly`` and ``<out_dir>/kpi_weekly`` by what the stored parts say."""
    for table, keys in TABLES.items():
        write_report_csv(merged_table(spark, out_dir, table), f"{out_dir}/{table}", list(keys))


def build_year(spark: SparkSession, data_dir: str, out_dir: str, year: int = DEFAULT_YEAR) -> None:
    """Store the parts of all months of ``year`` and the two tables."""
    store_parts(year_raw_trips(spark, data_dir, year), [f"{year}-{m:02d}" for m in range(1, 13)], out_dir)
    publish_tables(spark, out_dir)


def refresh_month(raw: DataFrame, month: str, out_dir: str) -> DataFrame:
    """Take in the re-issued file of ``month`` and return the hourly table of the year.

    ``raw`` holds the file's typed raw trips, the only ones that are read.
    Both tables in ``out_dir`` are replaced.
    """
    store_parts(raw.where(F.col("source_month") == month), [month], out_dir)
    publish_tables(raw.sparkSession, out_dir)
    return merged_table(raw.sparkSession, out_dir, "kpi_hourly")
