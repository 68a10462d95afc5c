"""Scoring forecasts against actual daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_actuals(raw: DataFrame, months: list[str], keys: list[str] | None = None) -> DataFrame:
    """Raw rows per pickup day (and keys) in the listed file months: ``Date``, ``Real_Data``.

    Nothing is cleaned and repeats count; a row counts only when its
    pickup's year and month equal its file month's.
    """
    keys = list(keys or [])
    pickup = F.col("tpep_pickup_datetime")
    rows = raw.where(F.col("source_month").isin(list(months))).where(
        F.date_format(pickup, "yyyy-MM") == F.col("source_month")
    )
    return rows.groupBy(*keys, F.to_date(pickup).alias("Date")).agg(F.count(F.lit(1)).alias("Real_Data"))


def with_actuals(forecast: DataFrame, actuals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Inner join of forecasts and actuals on (keys, Date); dates missing on either side drop."""
    keys = list(keys or [])
    return forecast.join(actuals, on=keys + ["Date"], how="inner")


def forecast_metrics(joined: DataFrame, models: list[str], keys: list[str] | None = None, actual: str = "Real_Data") -> DataFrame:
    """RMSE, MAE and MAPE (percent) per (keys, model) over dates with a prediction.

    MAPE skips zero actuals and is NULL when every actual is zero;
    ``n_scored`` counts the dates with a prediction.
    """
    keys = list(keys or [])
    stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in models)
    long = joined.selectExpr(*[f"`{k}`" for k in keys], f"CAST(`{actual}` AS DOUBLE) AS __y", f"stack({len(models)}, {stack}) AS (model, __p)")
    long = long.where(F.col("__p").isNotNull() & F.col("__y").isNotNull())
    err = F.col("__p") - F.col("__y")
    ape = F.when(F.col("__y") != 0, F.abs(err / F.col("__y")))
    return long.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        F.avg(F.abs(err)).alias("MAE"),
        (F.avg(ape) * 100.0).alias("MAPE"),
    )
