"""Unusual hours: seasonal z-scores of the hourly trip series, city-wide or per pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.columns import calendar_keys
from fareline.operators.anomaly import alerts, anomaly_labels, anomaly_report, clock_hours, seasonal_scores
from fareline.operators.kpi import hourly_series
from fareline.operators.quality import clean
from fareline.plans.kpis import keyed_clean_trips
from fareline.plans.tables import DEFAULT_YEAR, holdout_months, month_raw_trips
from fareline.sources.files import cut_lineage, read_report_csv, run_dir, write_report_csv

THRESHOLD = 3.0
HOURLY_SCHEMA = "date date, hour int, trips bigint, speed_mean double, total_money double, distance_sum double"


def _hourly(spark: SparkSession, data_dir: str, year: int, keys: list[str], clean_path: str | None = None) -> DataFrame:
    return hourly_series(keyed_clean_trips(spark, data_dir, year, clean_path), keys)


def seasonal_zscores(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Every hour of the year scored against the same weekday and hour."""
    scored = seasonal_scores(_hourly(spark, data_dir, year, [], clean_path))
    return scored.select(
        "date", "dow", "hour", "trips", "speed_mean", "revenue_per_mile", "z_trips", "z_speed", "z_rev_mile"
    )


def hourly_anomaly_labels(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Every hour with its three anomaly flags and label, Normal included."""
    labelled = anomaly_labels(_hourly(spark, data_dir, year, [], clean_path), [], THRESHOLD)
    return labelled.select(
        "date", "hour", "z_trips", "z_speed", "z_rev_mile", "anomaly_volume", "anomaly_congestion", "anomaly_price", "anomaly_type"
    )


def hourly_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    report_path: str | None = None,
    clean_path: str | None = None,
    hourly_path: str | None = None,
) -> DataFrame:
    """Hours with at least one anomaly label; also written as one CSV report.

    Starts from the stored ``kpi_hourly_timeseries`` at ``hourly_path`` where given.
    """
    stored = read_report_csv(spark, hourly_path, HOURLY_SCHEMA) if hourly_path else None
    hourly = stored if stored is not None else _hourly(spark, data_dir, year, [], clean_path)
    report = cut_lineage(anomaly_report(hourly, [], THRESHOLD), "anomaly-report")
    path = report_path or f"{run_dir(spark, 'anomalies')}/anomalies"
    write_report_csv(report, path, order_by=["date", "hour"])
    return report


def zone_hourly_anomalies(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """The anomaly report run per pickup zone, each zone against its own history."""
    return anomaly_report(_hourly(spark, data_dir, year, ["PULocationID"], clean_path), ["PULocationID"], THRESHOLD)


def new_month_alerts(
    spark: SparkSession, data_dir: str, months: list[str] | None = None, year: int = DEFAULT_YEAR, clean_path: str | None = None
) -> DataFrame:
    """Hours of newly arrived months that depart from the year's same weekday and hour, those without trips included."""
    months = months or holdout_months()
    new = hourly_series(calendar_keys(clean(month_raw_trips(spark, data_dir, months))))
    return alerts(clock_hours(spark, months), new, _hourly(spark, data_dir, year, [], clean_path), THRESHOLD)
