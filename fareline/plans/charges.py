"""Checks of what trips cost: totals against their parts, and fares against distance and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.forecast import fit_from_sums
from fareline.plans.tables import DEFAULT_YEAR, clean_trips
from fareline.sources.files import cut_lineage, run_dir, write_report_csv

# What a trip's total is made of.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

FARE_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "RatecodeID",
    "trip_distance",
    "trip_duration",
    "fare_amount",
]


def unexplained_charges(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Differences between trips' totals and the sum of their charges, in cents, per month and vendor."""
    total = F.col("total_amount").cast("double")
    for charge in CHARGES:
        total = total - F.col(charge).cast("double")
    trips = clean_trips(spark, data_dir, year, clean_path)
    counts = trips.groupBy("source_month", "VendorID", F.round(100 * total).cast("bigint").alias("difference_cents")).agg(F.count(F.lit(1)).alias("trips"))
    counts = cut_lineage(counts, "differences")  # read twice below
    totals = counts.groupBy("source_month", "VendorID").agg(F.sum("trips").alias("all_trips"))
    joined = counts.where("difference_cents <> 0").join(totals, ["source_month", "VendorID"])
    return joined.select(
        "source_month",
        "VendorID",
        "difference_cents",
        "trips",
        (100 * F.col("trips") / F.col("all_trips")).alias("trip_pct"),
        (F.col("trips") * F.col("difference_cents") / 100).alias("money"),
    )


def overcharged_trips(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, least_z: float = 3.0, out_dir: str | None = None, clean_path: str | None = None
) -> DataFrame:
    """Trips whose fare is far above what distance and duration explain for their rate code.

    The tariff of each rate code, a base price plus prices per mile and per
    minute, is fitted over all its trips and written to ``<out_dir>/tariffs``.
    A rate code with equal fares, or with a single trip, has no such trips.
    """
    out_dir = out_dir or run_dir(spark, "fares")
    trips = cut_lineage(clean_trips(spark, data_dir, year, clean_path).select(*FARE_COLUMNS), "fares")
    fitted = fit_from_sums(trips, ["RatecodeID"], ["trip_distance", "trip_duration"], "fare_amount")
    tariffs = fitted.select("RatecodeID", F.col("intercept").alias("base"), F.col("coef")[0].alias("per_mile"), F.col("coef")[1].alias("per_minute"))
    write_report_csv(tariffs, f"{out_dir}/tariffs", order_by=["RatecodeID"])
    tariffs = spark.read.schema("RatecodeID float, base double, per_mile double, per_minute double").option("header", True).csv(f"{out_dir}/tariffs")
    fare = F.col("fare_amount").cast("double")
    expected = F.col("base") + F.col("per_mile") * F.col("trip_distance") + F.col("per_minute") * F.col("trip_duration")
    judged = trips.join(F.broadcast(tariffs), "RatecodeID").withColumn("expected_fare", expected)
    rounding = F.abs(fare - F.col("expected_fare")) < 1e-9 * (1 + F.abs(fare))
    judged = judged.withColumn("above", F.when(rounding, 0.0).otherwise(fare - F.col("expected_fare")))
    varied = F.min("fare_amount") < F.max("fare_amount")
    spreads = judged.groupBy("RatecodeID").agg(F.when(varied, F.stddev_samp("above")).alias("spread")).where("spread > 0")
    # a row per rate code; dealt by rate code, nearly all trips would meet in one task
    scored = judged.join(F.broadcast(spreads), "RatecodeID").withColumn("z_fare", F.col("above") / F.col("spread"))
    return scored.where(F.col("z_fare") > least_z).select(*FARE_COLUMNS, "expected_fare", "z_fare")
