"""The whole year in stages, each starting from what the one before has stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans.anomalies import hourly_anomaly_report
from fareline.plans.cleaning import clean_monthly_trips
from fareline.plans.forecasting import daily_demand_forecast, forecast_evaluation
from fareline.plans.kpis import kpi_build
from fareline.plans.tables import DEFAULT_YEAR, read_clean_table
from fareline.sources.files import run_dir

#: Stored report of each delivered table, and whether its ``trips`` add up to the clean trips or a part of them.
REPORTS = {
    "trip_quality_report": ("clean/qa_summary", False),
    "kpi_build": ("kpi/kpi_monthly", True),
    "kpi_daily": ("kpi/kpi_daily", True),
    "kpi_weekly": ("kpi/kpi_weekly", True),
    "kpi_hourly": ("kpi/kpi_hourly", True),
    "kpi_monthly_pickup": ("kpi/kpi_monthly_pickup", True),
    "kpi_monthly_dropoff": ("kpi/kpi_monthly_dropoff", True),
    "kpi_monthly_payment_type": ("kpi/kpi_monthly_payment_type", True),
    "kpi_hourly_timeseries": ("kpi/kpi_hourly_timeseries", True),
    "hourly_anomaly_report": ("anomalies", True),
    "daily_demand_forecast": ("forecast/forecast_results", False),
    "forecast_with_actuals": ("scores/forecast_with_actuals", False),
    "forecast_evaluation": ("scores/model_performance_metrics", False),
}


def clean_stage(spark: SparkSession, data_dir: str, out_dir: str, year: int) -> None:
    clean_monthly_trips(spark, data_dir, year, f"{out_dir}/clean")


def kpi_stage(spark: SparkSession, data_dir: str, out_dir: str, year: int) -> None:
    kpi_build(spark, data_dir, year, f"{out_dir}/kpi", clean_path=f"{out_dir}/clean/clean_trips")


def anomaly_stage(spark: SparkSession, data_dir: str, out_dir: str, year: int) -> None:
    hourly_anomaly_report(spark, data_dir, year, f"{out_dir}/anomalies", hourly_path=f"{out_dir}/kpi/kpi_hourly_timeseries")


def forecast_stage(spark: SparkSession, data_dir: str, out_dir: str, year: int) -> None:
    daily_demand_forecast(spark, data_dir, year, f"{out_dir}/forecast", daily_path=f"{out_dir}/kpi/kpi_daily")


def score_stage(spark: SparkSession, data_dir: str, out_dir: str, year: int) -> None:
    """Only the holdout's actual counts come from the raw files in ``data_dir``."""
    forecast_evaluation(spark, data_dir, year, f"{out_dir}/scores", forecast_path=f"{out_dir}/forecast/forecast_results")


STAGES = {"clean": clean_stage, "kpi": kpi_stage, "anomalies": anomaly_stage, "forecast": forecast_stage, "scores": score_stage}


def delivered_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """(table_name, rows, trips) of every table stored in ``out_dir``; a missing one is an error."""
    count = F.count(F.lit(1)).alias("rows")
    tables = [read_clean_table(spark, f"{out_dir}/clean/clean_trips").agg(count, F.count(F.lit(1)).alias("trips")).select(F.lit("clean_monthly_trips").alias("table_name"), "*")]
    for name, (place, has_trips) in REPORTS.items():
        trips = F.coalesce(F.sum(F.col("trips").cast("bigint")), F.lit(0)) if has_trips else F.lit(None).cast("bigint")
        stored = spark.read.option("header", True).csv(f"{out_dir}/{place}")
        tables.append(stored.agg(count, trips.alias("trips")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, tables)


def staged_year_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = DEFAULT_YEAR, stages: list[str] | None = None
) -> DataFrame:
    """Run the year from raw files to forecast scores and list the tables delivered.

    ``stages`` runs only some of ``STAGES`` again, from what ``out_dir`` holds.
    """
    out_dir = out_dir or run_dir(spark, "year")
    for name in stages or STAGES:
        STAGES[name](spark, data_dir, out_dir, year)
    return delivered_tables(spark, out_dir)
