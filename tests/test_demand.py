"""Forecasts that add up, and forecasts replayed from the past."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.operators.quality import clean
from fareline.plans.demand import coherent_demand_forecast, every_day, forecast_backtest, zone_days
from fareline.plans.tables import clean_trips, month_raw_trips, zones


def test_parts_add_up_and_change_least(spark, sf001):
    table = coherent_demand_forecast(spark, sf001).toPandas()
    assert table["Date"].nunique() == 60 and not table.duplicated(["level", "Borough", "PULocationID", "Date"]).any()
    day = table[table["Date"] == table["Date"].min()].fillna({"Borough": "none"})
    zone, borough, city = (day[day["level"] == level] for level in ("zone", "borough", "city"))
    assert zone.groupby("Borough")["forecast"].sum().to_numpy() == pytest.approx(borough.set_index("Borough")["forecast"].sort_index().to_numpy())
    assert borough["forecast"].sum() == pytest.approx(city["forecast"].item())
    sums = np.vstack([np.eye(len(zone)), [zone["Borough"] == b for b in borough["Borough"]], np.ones(len(zone))])
    own = np.concatenate([zone["own_forecast"], borough["own_forecast"], city["own_forecast"]])
    assert zone["forecast"].to_numpy() == pytest.approx(np.linalg.lstsq(sums, own, rcond=None)[0], abs=1e-6)


def test_forecasts_beat_last_years_days(spark, sf001):
    """At each level the error is at most 0.8 of that of repeating the first 60 days of 2019."""
    table = coherent_demand_forecast(spark, sf001).toPandas()
    first = zone_days(clean_trips(spark, sf001), dt.date(2019, 1, 1), dt.date(2019, 3, 1)).toPandas()
    later = zone_days(clean(month_raw_trips(spark, sf001, ["2020-01", "2020-02"])), dt.date(2020, 1, 1), dt.date(2020, 2, 29)).toPandas()
    borough = dict(zones(spark, sf001).select("LocationID", "Borough").collect())
    keys = {"zone": lambda f: f["PULocationID"], "borough": lambda f: f["PULocationID"].map(borough).fillna("none"), "city": lambda f: f["PULocationID"] * 0}
    for level, key in keys.items():
        own = table[table["level"] == level]
        name = {"zone": own["PULocationID"], "borough": own["Borough"].fillna("none"), "city": own["forecast"] * 0}[level]
        old, new = ({(k, d): n for (k, d), n in f.groupby([key(f), "date"])["trips"].sum().items()} for f in (first, later))
        actual = np.array([new.get((k, d), 0) for k, d in zip(name, own["Date"])])
        naive = np.array([old.get((k, d.replace(year=2019) if (d.month, d.day) != (2, 29) else dt.date(2019, 3, 1)), 0) for k, d in zip(name, own["Date"])])
        assert np.sqrt(((own["forecast"] - actual) ** 2).mean()) <= 0.8 * np.sqrt(((naive - actual) ** 2).mean()), level


def test_backtest_sees_no_later_day(spark, sf0001, tmp_path):
    """The city's forecasts from the second cut-off equal those of a series that ends there."""
    from fareline.operators.forecast import fit_linear, predict_linear, seasonal_naive
    from fareline.operators.timeseries import feature_matrix

    scores = forecast_backtest(spark, sf0001, out_dir=str(tmp_path)).toPandas()
    assert not scores.duplicated(["PULocationID", "model", "days_ahead"]).any() and (scores["n_scored"] == 7).all() and set(scores["days_ahead"]) == set(range(1, 15))
    end = dt.date(2020, 1, 7)
    trips = clean_trips(spark, sf0001).unionByName(clean(month_raw_trips(spark, sf0001, ["2020-01"])))
    city = zone_days(trips, dt.date(2019, 1, 1), end).groupBy(F.lit(0).alias("k"), "date").agg(F.sum("trips").alias("trips"))
    series = every_day(city, ["k"], dt.date(2019, 1, 1), end)
    alone = seasonal_naive(series, ["k"], "trips", 14).join(predict_linear(fit_linear(feature_matrix(series, ["k"]), ["k"]), series, ["k"], "trips", 14), ["k", "Date"])
    written = spark.read.parquet(f"{tmp_path}/backtest").where((F.col("PULocationID") == 0) & (F.col("cut_off") == F.lit(end)))
    for column in ("Baseline", "Linear_Reg"):
        values = [[r[column] for r in frame.orderBy("Date").collect()] for frame in (written, alone)]
        assert len(values[0]) == 14 and values[0] == pytest.approx(values[1])


def test_backtest_cleans_the_trips_once(spark, sf0001, tmp_path, monkeypatch):
    from fareline.plans import demand

    class Enough(Exception):
        pass

    def check(daily, *_):
        assert not [f for f in daily.inputFiles() if "trip_records" in f]
        raise Enough

    monkeypatch.setattr(demand, "every_day", check)
    with pytest.raises(Enough):
        forecast_backtest(spark, sf0001, out_dir=str(tmp_path))
