"""Daily demand series, forecasts and their scoring, city-wide or per pickup zone.

The city-wide jobs are the keyed ones with no keys: every operator takes the
list of series keys, so ``zone_*`` jobs run the same plan for every pickup
zone at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.evaluate import daily_actuals, forecast_metrics, with_actuals
from fareline.operators.forecast import demand_models, fit_linear, fitted_values, predict_linear, sarimax, seasonal_naive
from fareline.operators.timeseries import densify, feature_matrix, forward_fill, holiday_calendar
from fareline.plans.tables import DEFAULT_YEAR, clean_trips, holdout_months, raw_trips
from fareline.sources.files import cut_lineage, read_report_csv, run_dir, write_report_csv

HORIZON = 60
MODELS = ["Baseline", "Linear_Reg", "ARIMA"]
ZONE_KEYS = ["PULocationID"]
FORECAST_SCHEMA = "Date date, Baseline double, Linear_Reg double, ARIMA double"


def trip_series(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Clean trips counted per (keys, pickup date), made gap-free and forward-filled.

    Columns: keys, ``date``, ``position``, ``trips_raw`` (NULL on days
    without trips) and ``trips`` (filled from the latest earlier day).
    """
    daily = (
        clean.select(*keys, F.to_date("tpep_pickup_datetime").alias("date"), "VendorID")
        .groupBy(*keys, "date")
        .agg(F.count(F.col("VendorID")).alias("trips_raw"))
    )
    return filled_series(daily, keys)


def filled_series(daily: DataFrame, keys: list[str]) -> DataFrame:
    """``trip_series`` from counts (keys, ``date``, ``trips_raw``) of the days that have trips."""
    dense = densify(daily, keys, "trips_raw")
    return forward_fill(dense, keys, "trips_raw", "trips").select(
        *keys, "date", "position", F.col("trips_raw").cast("bigint"), F.col("trips").cast("bigint")
    )


def _series(spark: SparkSession, data_dir: str, year: int, keys: list[str], clean_path: str | None = None) -> DataFrame:
    """The daily series, checkpointed: the models read it many times and it is small
    (days x series), so later stages restart from it rather than from the raw files."""
    return cut_lineage(trip_series(clean_trips(spark, data_dir, year, clean_path), keys))


def daily_trip_series_filled(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """The year's daily trips on a gap-free calendar, missing days carried forward."""
    return _series(spark, data_dir, year, [], clean_path)


def zone_daily_series(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Daily trips per pickup zone on each zone's gap-free calendar."""
    return _series(spark, data_dir, year, ZONE_KEYS, clean_path)


def calendar_feature_matrix(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Training rows of the linear model: calendar indicators, circular lag_7, target."""
    return feature_matrix(_series(spark, data_dir, year, [], clean_path), [])


def holidays(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Observed US federal holidays between two dates."""
    return holiday_calendar(spark, start, end)


def _baseline(series: DataFrame, keys: list[str]) -> DataFrame:
    return seasonal_naive(series, keys, "trips_raw", HORIZON)


def _linear(series: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    features = feature_matrix(series, keys)
    return features, fit_linear(features, keys)


def forecast_baseline(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """The next 60 days repeat the last 365 days of the (unfilled) series by position."""
    return _baseline(_series(spark, data_dir, year, [], clean_path), [])


def zone_forecast_baseline(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Seasonal-naive 60-day forecast for every pickup zone."""
    keys = ZONE_KEYS
    return _baseline(_series(spark, data_dir, year, keys, clean_path), keys)


def linear_model_fit(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Fitted values of least squares on the calendar features and lag of the daily series."""
    features, model = _linear(_series(spark, data_dir, year, [], clean_path), [])
    return fitted_values(features, model, [])


def forecast_linear(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Recursive 60-day forecast of the linear model, predictions fed back as lag_7."""
    series = _series(spark, data_dir, year, [], clean_path)
    _, model = _linear(series, [])
    return predict_linear(model, series, [], "trips", HORIZON)


def zone_forecast_linear(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, min_days: int = 14, clean_path: str | None = None
) -> DataFrame:
    """Recursive linear 60-day forecast fitted separately for every pickup zone with ``min_days`` days."""
    return _zone_linear(_series(spark, data_dir, year, ZONE_KEYS, clean_path), min_days)


def _zone_linear(series: DataFrame, min_days: int = 14) -> DataFrame:
    """Per-zone recursive linear forecasts for zones whose series has ``min_days`` days."""
    long_enough = series.groupBy(*ZONE_KEYS).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_days)
    series = series.join(long_enough.select(*ZONE_KEYS), on=ZONE_KEYS, how="left_semi")
    _, model = _linear(series, ZONE_KEYS)
    return predict_linear(model, series, ZONE_KEYS, "trips", HORIZON)


def forecast_sarimax(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """60-day seasonal ARIMA (2,1,1)(1,0,1,7) of log daily trips with a holiday regressor."""
    return sarimax(_series(spark, data_dir, year, [], clean_path), [], "trips", HORIZON).select("Date", "ARIMA", "status")


def zone_forecast_sarimax(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Seasonal ARIMA fitted per pickup zone, with a fit status per zone."""
    keys = ZONE_KEYS
    return sarimax(_series(spark, data_dir, year, keys, clean_path), keys, "trips", HORIZON)


def zone_demand_models(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """The seasonal ARIMA of the city (zone 0) and of each busy zone, and how much holidays change demand.

    A zone is busy if no day of the year is without a trip.
    """
    date = F.to_date("tpep_pickup_datetime")
    trips = clean_trips(spark, data_dir, year, clean_path).select("PULocationID", date.alias("date")).where(F.year("date") == year)
    daily = cut_lineage(trips.groupBy("PULocationID", "date").agg(F.count(F.lit(1)).alias("trips")), "zone-days")
    city = daily.groupBy(F.lit(0).cast("bigint").alias("PULocationID"), "date").agg(F.sum("trips").alias("trips"))
    every = city.unionByName(daily)
    days = F.datediff(F.lit(f"{year + 1}-01-01").cast("date"), F.lit(f"{year}-01-01").cast("date"))
    busy = every.groupBy("PULocationID").agg(F.count("date").alias("n")).where(F.col("n") == days).select("PULocationID")
    models = demand_models(every.join(busy, "PULocationID", "left_semi"), ZONE_KEYS)
    return models.select(
        "PULocationID", "ar1", "ar2", "ma1", "sar7", "sma7", "holiday", "sigma2", "log_likelihood",
        (100 * (F.exp("holiday") - 1)).alias("holiday_pct"),
    )


def forecast_table(series: DataFrame, keys: list[str]) -> DataFrame:
    """``Date``, ``Baseline``, ``Linear_Reg`` and ``ARIMA`` side by side per series."""
    base = _baseline(series, keys)
    _, model = _linear(series, keys)
    lin = predict_linear(model, series, keys, "trips", HORIZON)
    arima = sarimax(series, keys, "trips", HORIZON).select(*keys, "Date", "ARIMA")
    return base.join(lin, on=keys + ["Date"], how="full").join(arima, on=keys + ["Date"], how="full").select(
        *keys, "Date", "Baseline", "Linear_Reg", "ARIMA"
    )


def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    out_dir: str | None = None,
    clean_path: str | None = None,
    daily_path: str | None = None,
) -> DataFrame:
    """Baseline, linear and seasonal ARIMA forecasts of daily trips for the 60 days after the year.

    Writes the forecast table and the filled history (``date``,
    ``Historical``) as CSV under ``out_dir``.  Starts from the stored
    ``kpi_daily`` table at ``daily_path`` where given.
    """
    out_dir = out_dir or run_dir(spark, "forecast")
    if daily_path:
        stored = spark.read.option("header", True).csv(daily_path)
        daily = stored.select(F.col("date").cast("date"), F.col("trips").cast("bigint").alias("trips_raw"))
        series = cut_lineage(filled_series(daily, []))
    else:
        series = _series(spark, data_dir, year, [], clean_path)
    table = cut_lineage(forecast_table(series, []), "forecast-table")
    write_report_csv(table, f"{out_dir}/forecast_results", order_by=["Date"])
    history = series.select("date", F.col("trips").alias("Historical"))
    write_report_csv(history, f"{out_dir}/historical_data", order_by=["date"])
    return table


def daily_actual_counts(
    spark: SparkSession, data_dir: str, months: list[str] | None = None
) -> DataFrame:
    """Raw, uncleaned trips per pickup day of the holdout files (default 2020-01 and 2020-02)."""
    return daily_actuals(raw_trips(spark, data_dir), months or holdout_months())


def forecast_with_actuals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Forecasts joined to actual daily counts on dates present in both."""
    table = forecast_table(_series(spark, data_dir, year, [], clean_path), [])
    return with_actuals(table, daily_actual_counts(spark, data_dir), [])


def forecast_evaluation(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    out_dir: str | None = None,
    clean_path: str | None = None,
    forecast_path: str | None = None,
) -> DataFrame:
    """RMSE, MAE and MAPE of the three forecasts against the holdout's actual counts.

    Writes the joined forecasts with ``Real_Data`` as a new table and the
    metrics table under ``out_dir``; the forecast itself is left intact.
    Scores the stored forecast at ``forecast_path`` where given.
    """
    out_dir = out_dir or run_dir(spark, "evaluation")
    if forecast_path:
        forecast = read_report_csv(spark, forecast_path, FORECAST_SCHEMA)
    else:
        forecast = forecast_table(_series(spark, data_dir, year, [], clean_path), [])
    joined = cut_lineage(with_actuals(forecast, daily_actual_counts(spark, data_dir), []))
    write_report_csv(joined, f"{out_dir}/forecast_with_actuals", order_by=["Date"])
    metrics = forecast_metrics(joined, MODELS)
    write_report_csv(metrics, f"{out_dir}/model_performance_metrics")
    return metrics


def zone_forecast_metrics(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Per-zone scores of the baseline and linear forecasts against each zone's holdout counts."""
    keys = ZONE_KEYS
    series = _series(spark, data_dir, year, keys, clean_path)
    table = _baseline(series, keys).join(_zone_linear(series), on=keys + ["Date"], how="full")
    actuals = daily_actuals(raw_trips(spark, data_dir), holdout_months(), keys)
    return forecast_metrics(with_actuals(table, actuals, keys), ["Baseline", "Linear_Reg"], keys)


def zone_forecast_evaluation_sarimax(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Per-zone RMSE, MAE and MAPE of the seasonal ARIMA forecasts against each zone's holdout counts.

    Scored like ``zone_forecast_metrics``: forecasts and actual raw daily
    counts are joined on (zone, date), dates with no forecast (a zone whose
    fit failed) are skipped, and zones with no scored date have no row.
    """
    keys = ZONE_KEYS
    arima = sarimax(_series(spark, data_dir, year, keys, clean_path), keys, "trips", HORIZON).select(*keys, "Date", "ARIMA")
    actuals = daily_actuals(raw_trips(spark, data_dir), holdout_months(), keys)
    return forecast_metrics(with_actuals(arima, actuals, keys), ["ARIMA"], keys)


def forecast_timeline(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, history_days: int = 30, clean_path: str | None = None) -> DataFrame:
    """One long table for a timeline chart: the last 30 filled days, each forecast and the actuals."""
    series = _series(spark, data_dir, year, [], clean_path)
    n = series.select(F.max("position")).scalar()
    hist = series.where(F.col("position") > n - history_days).select(
        F.lit("Historical").alias("series"), "date", F.col("trips").cast("double").alias("value")
    )
    table = forecast_table(series, [])
    fc = table.selectExpr(
        "stack(3, 'Baseline', Date, Baseline, 'Linear_Reg', Date, Linear_Reg, 'ARIMA', Date, ARIMA) AS (series, date, value)"
    )
    actual = daily_actual_counts(spark, data_dir).select(
        F.lit("Real_Data").alias("series"), F.col("Date").alias("date"), F.col("Real_Data").cast("double").alias("value")
    )
    return hist.unionByName(fc).unionByName(actual)
