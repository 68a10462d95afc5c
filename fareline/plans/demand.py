"""Demand of the city, its boroughs and its zones: forecasts that add up, and forecasts replayed from the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.evaluate import forecast_metrics
from fareline.operators.forecast import fit_linear, predict_linear, seasonal_naive
from fareline.operators.hierarchy import reconcile
from fareline.operators.quality import clean
from fareline.operators.timeseries import feature_matrix
from fareline.plans.tables import DEFAULT_YEAR, clean_trips, holdout_months, month_raw_trips, zones
from fareline.sources.files import cut_lineage, run_dir

LEVELS = ["level", "Borough", "PULocationID"]


def zone_days(trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trips per pickup zone and ``date`` in a span of days; days without a trip have no row."""
    date = F.to_date("tpep_pickup_datetime").alias("date")
    return trips.select("PULocationID", date).where(F.col("date").between(F.lit(first), F.lit(last))).groupBy("PULocationID", "date").agg(F.count(F.lit(1)).alias("trips"))


def every_day(daily: DataFrame, keys: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """(keys, date, position, trips) for each series on every day of a span, 0 where ``daily`` has no row."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    spine = daily.select(*keys).distinct().select(*keys, days).withColumn("trips", F.lit(0).cast("long"))
    position = F.datediff("date", F.lit(first)).alias("position")
    return spine.unionByName(daily).groupBy(*keys, "date").agg(F.sum("trips").alias("trips")).select(*keys, "date", position, "trips")


def weekday_forecast(series: DataFrame, keys: list[str], first: dt.date, horizon: int, weeks: int = 4) -> DataFrame:
    """For each of ``horizon`` days from ``first``, the mean of the same weekday around the same date a year before.

    Takes days up to ``weeks`` weeks away from 52 weeks before, as far as the
    series has them; ``own_forecast`` is their mean.
    """
    steps = series.select(*keys, "date", "trips", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks))).alias("week"))
    steps = steps.withColumn("Date_", F.date_add("date", 364 + 7 * F.col("week")))
    inside = steps.where(F.col("Date_").between(F.lit(first), F.lit(first + dt.timedelta(horizon - 1))))
    return inside.groupBy(*keys, F.col("Date_").alias("Date")).agg(F.avg("trips").alias("own_forecast"))


def coherent_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, horizon: int = 60, clean_path: str | None = None
) -> DataFrame:
    """Daily trips after the year for the city, its boroughs and zones; the parts add up to the whole on every date.

    Each series is forecast on its own, then all are changed as little as it
    takes (``fareline.operators.hierarchy``).
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    daily = zone_days(clean_trips(spark, data_dir, year, clean_path), first, last)
    boroughs = zones(spark, data_dir).select(F.col("LocationID").alias("PULocationID"), "Borough")
    daily = cut_lineage(daily.join(boroughs, "PULocationID", "left"), "zone-days")

    def series(level: str, borough: Column, zone: Column) -> DataFrame:
        own = daily.select(F.lit(level).alias("level"), borough.alias("Borough"), zone.alias("PULocationID"), "date", "trips")
        return own.groupBy(*LEVELS, "date").agg(F.sum("trips").alias("trips"))

    nothing = F.lit(None)
    levels = series("city", nothing.cast("string"), nothing.cast("bigint")).unionByName(series("borough", F.col("Borough"), nothing.cast("bigint")))
    levels = every_day(levels.unionByName(series("zone", F.col("Borough"), F.col("PULocationID"))), LEVELS, first, last)
    own = cut_lineage(weekday_forecast(levels, LEVELS, last + dt.timedelta(1), horizon), "own-forecasts")
    at = {level: own.where(F.col("level") == level) for level in ("city", "borough", "zone")}
    bottom = cut_lineage(reconcile(at["zone"], at["borough"], at["city"], "Borough", "PULocationID", "own_forecast", "Date"), "zone-forecasts")
    sums = bottom.groupBy("Date", "Borough").agg(F.sum("forecast").alias("forecast")).withColumn("level", F.lit("borough"))
    total = bottom.groupBy("Date").agg(F.sum("forecast").alias("forecast")).select("Date", F.lit(None).cast("string").alias("Borough"), "forecast", F.lit("city").alias("level"))
    upper = sums.unionByName(total).select(*(F.col(c).alias(f"_{c}") for c in ("level", "Borough", "Date")), "forecast")
    same = (F.col("level") == F.col("_level")) & F.col("Borough").eqNullSafe(F.col("_Borough")) & (F.col("Date") == F.col("_Date"))
    columns = [*LEVELS, "Date", "own_forecast", "forecast"]
    return own.where("level <> 'zone'").join(upper, same).select(*columns).unionByName(bottom.select(*columns))


def forecast_backtest(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, cut_offs: int = 7, days: int = 14, out_dir: str | None = None, clean_path: str | None = None
) -> DataFrame:
    """Errors of the baseline and the linear model by days ahead, for the city (zone 0) and every pickup zone.

    Forecasts are replayed from the end of the year and every week after it.
    Each series is copied once per cut-off, without the days after it, and
    all copies are fitted side by side.  Every forecast is written to
    ``<out_dir>/backtest`` with its cut-off and the actual trips.
    """
    out_dir = out_dir or run_dir(spark, "backtest")
    first, start = dt.date(year, 1, 1), dt.date(year, 12, 31)
    months = holdout_months(year + 1)
    last = dt.date(year + 1, len(months) + 1, 1) - dt.timedelta(1)
    trips = clean_trips(spark, data_dir, year, clean_path).unionByName(clean(month_raw_trips(spark, data_dir, months)))
    daily = cut_lineage(zone_days(trips, first, last), "zone-days")  # read several times below
    known = daily.where(F.col("date") <= F.lit(start)).select("PULocationID").distinct()
    city = daily.groupBy(F.lit(0).cast("bigint").alias("PULocationID"), "date").agg(F.sum("trips").alias("trips"))
    series = cut_lineage(every_day(city.unionByName(daily.join(known, "PULocationID", "left_semi")), ["PULocationID"], first, last), "series")

    keys = ["PULocationID", "cut_off"]
    dates = F.array(*(F.lit(start + dt.timedelta(7 * i)) for i in range(cut_offs)))
    past = cut_lineage(series.select("*", F.explode(dates).alias("cut_off")).where("date <= cut_off"), "past")
    baseline = seasonal_naive(past, keys, "trips", days)
    linear = predict_linear(fit_linear(feature_matrix(past, keys), keys), past, keys, "trips", days)
    actual = series.select("PULocationID", F.col("date").alias("Date"), F.col("trips").alias("Real_Data"))
    scored = baseline.join(linear, [*keys, "Date"]).join(actual, ["PULocationID", "Date"]).withColumn("days_ahead", F.datediff("Date", "cut_off"))
    scored.write.mode("overwrite").parquet(f"{out_dir}/backtest")
    metrics = forecast_metrics(spark.read.parquet(f"{out_dir}/backtest"), ["Baseline", "Linear_Reg"], ["PULocationID", "days_ahead"])
    return metrics.select("PULocationID", "model", "days_ahead", "n_scored", "RMSE", "MAE", "MAPE")
