"""Fleet and flow jobs over the clean trips of a year: trips under way, zone pairs, trips reported twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.flows import TIMES_AND_ZONES, in_progress, reported_again, zone_flows
from fareline.operators.kpi import kpi
from fareline.plans.kpis import kpi_input
from fareline.plans.tables import DEFAULT_YEAR, clean_trips, zones
from fareline.sources.files import cut_lineage


def double_reported_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Trips that clean data still counts more than once because their records differ in some detail."""
    return reported_again(clean_trips(spark, data_dir, year, clean_path, deal_by=TIMES_AND_ZONES))


def trips_in_progress(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Mean and peak number of trips under way at once in every hour, to size the fleet."""
    times = clean_trips(spark, data_dir, year, clean_path).select("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return in_progress(cut_lineage(times, "trip-times"))


def zone_pair_flows(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Trips between every two zones with the flow back, typical duration and revenue."""
    pairs = kpi(kpi_input(spark, data_dir, year, clean_path), ["PULocationID", "DOLocationID"])
    return zone_flows(pairs, zones(spark, data_dir))
