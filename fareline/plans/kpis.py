"""KPI jobs over the clean trips of a year, and the chart views built on them.

Every job reads the stored clean table at ``clean_path`` or, without one,
cleans the year's raw files in the same plan (one dedup shuffle).  ``kpi_build`` produces all eight KPI tables from
one persisted, narrow projection of the clean trips, so the raw files are
read and deduplicated once for the eight groupings.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import calendar_keys
from fareline.operators.kpi import (
    KPI_INPUT_COLUMNS,
    hourly_series,
    kpi,
    kpi_merged,
    with_day_label,
    with_shares,
    year_totals,
)
from fareline.operators.views import gaussian_kde, histogram, labelled_pivot, pareto, week_matrix
from fareline.plans.tables import DEFAULT_YEAR, clean_trips, zones
from fareline.sources.files import cut_lineage, run_dir, write_report_csv

# Output column names of the revenue pivot, per payment type code.
PAYMENT_COLUMNS = {0.0: "unknown", 1.0: "credit_card", 2.0: "cash", 3.0: "no_charge", 4.0: "dispute"}


def keyed_clean_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """The columns of clean trips that KPIs read, plus calendar keys."""
    return calendar_keys(clean_trips(spark, data_dir, year, clean_path).select(*KPI_INPUT_COLUMNS))


def kpi_input(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """``keyed_clean_trips`` written once as a narrow table and read back.

    Exact quantiles read their input more than once (the measures with a
    sketch's brackets, then the narrowing pass); reading a written table
    keeps the raw files from being cleaned again for each pass and lets a
    lost executor restart from storage.
    """
    return cut_lineage(keyed_clean_trips(spark, data_dir, year, clean_path), "kpi-input")


def daily_table(trips: DataFrame, approx: bool = False) -> DataFrame:
    return with_shares(kpi(trips, ["date"], approx=approx))


def monthly_table(trips: DataFrame, key: str | None = None, approx: bool = False, totals=None) -> DataFrame:
    keys = ["month"] + ([key] if key else [])
    return with_shares(kpi(trips, keys, approx=approx), totals)


def weekly_table(trips: DataFrame, exact: bool = False, totals=None) -> DataFrame:
    return with_shares(kpi_merged(trips, ["week_start"], exact=exact), totals).orderBy("week_start")


def hourly_table(trips: DataFrame, exact: bool = False, totals=None) -> DataFrame:
    merged = with_day_label(kpi_merged(trips, ["dow", "hour"], exact=exact))
    return with_shares(merged, totals)


def kpi_daily(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Twelve trip measures per pickup date, with shares of the year."""
    return daily_table(kpi_input(spark, data_dir, year, clean_path))


def approx_kpi_daily(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """``kpi_daily`` with sketch-based quantiles (rank error at most n/10000 per group)."""
    return daily_table(keyed_clean_trips(spark, data_dir, year, clean_path), approx=True)


def kpi_daily_by_vendor(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Twelve trip measures per pickup date and meter vendor, shares of the whole year."""
    return with_shares(kpi(kpi_input(spark, data_dir, year, clean_path), ["date", "VendorID"]))


def kpi_monthly(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Twelve trip measures per pickup month, with shares of the year."""
    return monthly_table(kpi_input(spark, data_dir, year, clean_path))


def kpi_monthly_pickup(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Twelve trip measures per month and pickup zone, shares of the whole year."""
    return monthly_table(kpi_input(spark, data_dir, year, clean_path), "PULocationID")


def approx_kpi_monthly_pickup(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """``kpi_monthly_pickup`` with sketch-based quantiles, for hot zones at full scale."""
    return monthly_table(keyed_clean_trips(spark, data_dir, year, clean_path), "PULocationID", approx=True)


def kpi_monthly_dropoff(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Twelve trip measures per month and dropoff zone, shares of the whole year."""
    return monthly_table(kpi_input(spark, data_dir, year, clean_path), "DOLocationID")


def kpi_monthly_payment_type(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Twelve trip measures per month and payment type, shares of the whole year."""
    return monthly_table(kpi_input(spark, data_dir, year, clean_path), "payment_type")


def kpi_weekly(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Weekly measures; a week spanning two months averages its two monthly parts."""
    return weekly_table(kpi_input(spark, data_dir, year, clean_path))


def kpi_weekly_exact(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Weekly measures computed over each week's trips at once."""
    return weekly_table(kpi_input(spark, data_dir, year, clean_path), exact=True)


def kpi_hourly(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Measures per weekday and hour, merged from monthly parts, with the weekday label."""
    return hourly_table(kpi_input(spark, data_dir, year, clean_path))


def kpi_hourly_exact(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Measures per weekday and hour over all the year's trips in each slot."""
    return hourly_table(kpi_input(spark, data_dir, year, clean_path), exact=True)


def kpi_hourly_timeseries(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Trips, mean speed, money and distance per date and hour (no row for empty hours)."""
    return hourly_series(keyed_clean_trips(spark, data_dir, year, clean_path))


def kpi_build(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, out_dir: str | None = None, clean_path: str | None = None
) -> DataFrame:
    """Build and write the eight KPI tables of a year; return the monthly one.

    Writes CSV tables ``kpi_hourly``, ``kpi_daily``, ``kpi_weekly``,
    ``kpi_monthly``, ``kpi_monthly_pickup``, ``kpi_monthly_dropoff``,
    ``kpi_monthly_payment_type`` and ``kpi_hourly_timeseries`` under
    ``out_dir``.  Shares use the monthly table's totals.  The narrow keyed
    projection of the clean trips is written once; the eight tables are
    then built and written as concurrent Spark jobs, since each is small next to
    the cluster.  Raises when the year has no clean trips.
    """
    out_dir = out_dir or run_dir(spark, "kpi")
    trips = kpi_input(spark, data_dir, year, clean_path)
    if trips.count() == 0:
        raise ValueError(f"no clean trips in {year}; nothing to aggregate")
    monthly_raw = kpi(trips, ["month"])
    totals = year_totals(monthly_raw)
    monthly = with_shares(monthly_raw, totals)
    tables = {
        "kpi_monthly": (lambda: monthly, ["month"]),
        "kpi_hourly": (lambda: hourly_table(trips, totals=totals), ["dow", "hour"]),
        "kpi_daily": (lambda: with_shares(kpi(trips, ["date"]), totals), ["date"]),
        "kpi_weekly": (lambda: weekly_table(trips, totals=totals), ["week_start"]),
        "kpi_monthly_pickup": (lambda: monthly_table(trips, "PULocationID", totals=totals), ["month", "PULocationID"]),
        "kpi_monthly_dropoff": (lambda: monthly_table(trips, "DOLocationID", totals=totals), ["month", "DOLocationID"]),
        "kpi_monthly_payment_type": (
            lambda: monthly_table(trips, "payment_type", totals=totals),
            ["month", "payment_type"],
        ),
        "kpi_hourly_timeseries": (lambda: hourly_series(trips), ["date", "hour"]),
    }

    def build_and_write(name: str) -> None:
        build, order = tables[name]
        write_report_csv(build(), f"{out_dir}/{name}", order)

    # Building a table with exact quantiles runs Spark jobs itself, so building happens in the pool too.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for f in [pool.submit(build_and_write, name) for name in tables]:
            f.result()
    return monthly


# Views over the KPI tables.


def daily_revenue_volume(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Daily trips beside daily revenue, for the revenue-versus-volume trend."""
    daily = kpi(keyed_clean_trips(spark, data_dir, year, clean_path), ["date"], quantiles=False)
    return daily.select("date", "trips", F.col("total_money").alias("revenue"))


def payment_revenue_pivot(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Revenue per month, one column per payment type (NULL where a type has no trips)."""
    trips = keyed_clean_trips(spark, data_dir, year, clean_path)
    per_type = trips.where(F.col("payment_type").isNotNull()).groupBy("month", "payment_type").agg(
        F.sum(F.col("total_amount").cast("double")).alias("total_money")
    )
    return labelled_pivot(per_type, "month", "payment_type", "total_money", PAYMENT_COLUMNS)


def speed_by_hour(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Congestion index: the unweighted mean of the weekday slots' mean speed per hour."""
    hourly = kpi_merged(keyed_clean_trips(spark, data_dir, year, clean_path), ["dow", "hour"], quantiles=False)
    return hourly.groupBy("hour").agg(F.avg("speed_mean").alias("speed_mean"))


def revenue_per_trip_matrix(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Revenue per trip as a weekday-by-hour matrix, Monday first."""
    hourly = with_day_label(kpi_merged(keyed_clean_trips(spark, data_dir, year, clean_path), ["dow", "hour"], quantiles=False))
    return week_matrix(hourly, F.try_divide(F.col("total_money"), F.col("trips")))


def trips_matrix(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Trip counts as a weekday-by-hour matrix, Monday first."""
    hourly = with_day_label(kpi_merged(keyed_clean_trips(spark, data_dir, year, clean_path), ["dow", "hour"], quantiles=False))
    return week_matrix(hourly, "trips", out_type="bigint")


def _daily_distance_means(spark: SparkSession, data_dir: str, year: int, clean_path: str | None = None) -> DataFrame:
    trips = keyed_clean_trips(spark, data_dir, year, clean_path)
    return trips.where(F.col("date").isNotNull()).groupBy("date").agg(F.avg("trip_distance").alias("distance_mean"))


def distance_mean_histogram(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, bins: int = 36, clean_path: str | None = None) -> DataFrame:
    """Density histogram of the daily mean trip distance."""
    return histogram(_daily_distance_means(spark, data_dir, year, clean_path), "distance_mean", bins)


def distance_mean_kde(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, points: int = 200, clean_path: str | None = None) -> DataFrame:
    """Gaussian kernel density curve of the daily mean trip distance."""
    return gaussian_kde(_daily_distance_means(spark, data_dir, year, clean_path), "distance_mean", points)


def weekly_duration_band(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Weekly median and 95th percentile duration (month-merged as in ``kpi_weekly``)."""
    weekly = kpi_merged(kpi_input(spark, data_dir, year, clean_path), ["week_start"])
    return weekly.select("week_start", "duration_p50", "duration_p95").orderBy("week_start")


def _zone_trips(spark: SparkSession, data_dir: str, year: int, key: str, clean_path: str | None = None) -> DataFrame:
    trips = keyed_clean_trips(spark, data_dir, year, clean_path)
    return trips.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.col("VendorID")).alias("trips"))


def pickup_zone_pareto(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Pickup zones by trips, busiest first, with cumulative percent and zone name."""
    return pareto(_zone_trips(spark, data_dir, year, "PULocationID", clean_path), "PULocationID", zones=zones(spark, data_dir))


def dropoff_zone_pareto(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Dropoff zones by trips, busiest first, with cumulative percent and zone name."""
    return pareto(_zone_trips(spark, data_dir, year, "DOLocationID", clean_path), "DOLocationID", zones=zones(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, top_n: int = 50, clean_path: str | None = None) -> DataFrame:
    """The busiest pickup zones; cumulative percent stays relative to all zones."""
    counts = _zone_trips(spark, data_dir, year, "PULocationID", clean_path)
    return pareto(counts, "PULocationID", zones=zones(spark, data_dir), top_n=top_n)


def top_dropoff_zones(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, top_n: int = 50, clean_path: str | None = None) -> DataFrame:
    """The busiest dropoff zones; cumulative percent stays relative to all zones."""
    counts = _zone_trips(spark, data_dir, year, "DOLocationID", clean_path)
    return pareto(counts, "DOLocationID", zones=zones(spark, data_dir), top_n=top_n)
