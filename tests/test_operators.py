"""KPI, view, anomaly, time-series and forecast operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.anomaly import anomaly_labels, zscores
from fareline.operators.evaluate import forecast_metrics
from fareline.operators.forecast import fit_linear, fitted_values, predict_linear, seasonal_naive
from fareline.operators.kpi import kpi, kpi_merged, with_shares
from fareline.operators.timeseries import circular_lag, densify, feature_matrix, forward_fill, holiday_calendar
from fareline.operators.views import gaussian_kde, histogram, pareto


def durations_frame(spark, rows):
    schema = "month string, week_start date, trip_duration double, VendorID float, avg_speed double, total_amount float, passenger_count float, trip_distance double"
    data = [(m, w, d, 1.0, 10.0, 10.0, 1.0, 2.0) for m, w, d in rows]
    return spark.createDataFrame(data, schema)


def test_interpolated_quantiles(spark):
    week = dt.date(2019, 1, 7)
    df = durations_frame(spark, [("2019-01", week, d) for d in (1.0, 2.0, 3.0, 10.0)])
    r = kpi(df, ["month"]).collect()[0]
    assert r.duration_p50 == pytest.approx(2.5)
    assert r.duration_p95 == pytest.approx(8.95)
    assert r.trips == 4


def test_split_week_averages_month_parts(spark):
    week = dt.date(2019, 1, 28)
    rows = [("2019-01", week, 10.0)] * 3 + [("2019-02", week, 40.0)]
    df = durations_frame(spark, rows)
    merged = kpi_merged(df, ["week_start"]).collect()[0]
    assert merged.duration_mean == pytest.approx(25.0)
    assert merged.duration_p50 == pytest.approx(25.0)
    assert merged.trips == 4
    exact = kpi_merged(df, ["week_start"], exact=True).collect()[0]
    assert exact.duration_mean == pytest.approx(17.5)
    assert exact.duration_p50 == pytest.approx(10.0)


def test_shares_sum_to_100(spark, sf001):
    from fareline.plans.kpis import kpi_daily, kpi_monthly_pickup

    for table in (kpi_daily(spark, sf001), kpi_monthly_pickup(spark, sf001)):
        s = table.agg(F.sum("trip_pct"), F.sum("money_pct")).collect()[0]
        assert s[0] == pytest.approx(100.0)
        assert s[1] == pytest.approx(100.0)


def test_shares_with_given_totals(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("b", 3, 30.0)], "k string, trips long, total_money double")
    totals = spark.createDataFrame([(8, 80.0)], "__year_trips long, __year_money double")
    got = {r.k: (r.trip_pct, r.money_pct) for r in with_shares(df, totals).collect()}
    assert got == {"a": (12.5, 12.5), "b": (37.5, 37.5)}


def hourly_slot(spark, values):
    """One weekday-hour slot: the same Monday hour in consecutive weeks."""
    start = dt.date(2019, 1, 7)
    rows = [(start + dt.timedelta(weeks=i), 8, v, 10.0, 100.0, 10.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, hour int, trips long, speed_mean double, total_money double, distance_sum double")


@pytest.mark.parametrize(
    "values,z,label",
    [
        ([100] * 10 + [200], 3.0151, "High Demand"),
        ([100] * 10 + [0], -3.0151, "Low Demand"),
        ([100] * 9 + [200], 2.8460, "Normal"),
    ],
)
def test_zscore_labels(spark, values, z, label):
    out = anomaly_labels(hourly_slot(spark, values)).orderBy("date").collect()
    assert out[-1].z_trips == pytest.approx(z, abs=1e-4)
    assert out[-1].anomaly_type == label
    assert sum(r.z_trips for r in out) == pytest.approx(0.0, abs=1e-9)


def test_zscore_constant_and_single(spark):
    only_trips = {"trips": "z_trips"}
    constant = zscores(hourly_slot(spark, [5, 5, 5]), ["hour"], only_trips).collect()
    assert {r.z_trips for r in constant} == {0.0}
    assert zscores(hourly_slot(spark, [7]), ["hour"], only_trips).collect()[0].z_trips == 0.0


def test_every_label_combination(spark):
    rows = [(1, 0, -4.0, 0.0, 0.0), (2, 0, 0.0, -3.5, 0.0), (3, 0, 0.0, 0.0, 3.5), (4, 0, 4.0, -4.0, 4.0), (5, 0, 3.0, -3.0, 3.0)]
    df = spark.createDataFrame(rows, "id int, dow int, z_trips double, z_speed double, z_rev_mile double")
    from fareline.operators.anomaly import flag_anomalies, label_anomalies

    got = {r.id: r.anomaly_type for r in label_anomalies(flag_anomalies(df)).collect()}
    assert got == {
        1: "Low Demand",
        2: "Traffic Jam",
        3: "High Price",
        4: "High Demand, Traffic Jam, High Price",
        5: "Normal",
    }


def test_pareto_cumulative(spark):
    df = spark.createDataFrame([(3, 30), (1, 40), (2, 30)], "zone long, trips long")
    out = pareto(df, "zone").orderBy("rank").collect()
    assert [(r.zone, r.cumulative_pct) for r in out] == [(1, 40.0), (2, 70.0), (3, 100.0)]
    top = pareto(df, "zone", top_n=2).collect()
    assert len(top) == 2 and max(r.cumulative_pct for r in top) == 70.0


def series_frame(spark, values, start=dt.date(2019, 1, 1)):
    rows = [(start + dt.timedelta(days=i), i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, position int, trips long")


def test_circular_lag(spark):
    df = series_frame(spark, list(range(1, 15)))
    got = [r.lag_7 for r in circular_lag(df, [], "trips").orderBy("position").collect()]
    assert got == list(range(8, 15)) + list(range(1, 8))


def test_densify_and_forward_fill(spark):
    rows = [("a", dt.date(2019, 1, 1), 5), ("a", dt.date(2019, 1, 4), 7), ("b", dt.date(2019, 1, 2), 1)]
    df = spark.createDataFrame(rows, "k string, date date, v long")
    out = forward_fill(densify(df, ["k"], "v"), ["k"], "v", "filled").orderBy("k", "date").collect()
    assert [(r.k, r.position, r.v, r.filled) for r in out] == [
        ("a", 0, 5, 5),
        ("a", 1, None, 5),
        ("a", 2, None, 5),
        ("a", 3, 7, 7),
        ("b", 0, 1, 1),
    ]


def test_holidays(spark):
    jan_feb = [r.date for r in holiday_calendar(spark, "2020-01-01", "2020-02-29").orderBy("date").collect()]
    assert jan_feb == [dt.date(2020, 1, 1), dt.date(2020, 1, 20), dt.date(2020, 2, 17)]
    dec = [r.date for r in holiday_calendar(spark, "1999-12-01", "1999-12-31").orderBy("date").collect()]
    assert dec == [dt.date(1999, 12, 24), dt.date(1999, 12, 31)]
    year = [r.date for r in holiday_calendar(spark, "2021-01-01", "2021-12-31").collect()]
    assert dt.date(2021, 6, 18) in year and dt.date(2021, 12, 24) in year and len(year) == 12


def test_seasonal_naive_repeats_by_position(spark):
    df = series_frame(spark, list(range(1, 401)))
    out = seasonal_naive(df, [], "trips", horizon=60).orderBy("Date").collect()
    assert out[0].Date == dt.date(2019, 1, 1) + dt.timedelta(days=400)
    assert [r.Baseline for r in out[:3]] == [36.0, 37.0, 38.0]
    short = seasonal_naive(series_frame(spark, [1, 2, 3]), [], "trips", horizon=7).orderBy("Date").collect()
    assert [r.Baseline for r in short] == [1.0, 2.0, 3.0, 1.0, 2.0, 3.0, 1.0]


def test_recursive_forecast(spark):
    model = spark.createDataFrame([(1.0, [0.0] * 20 + [0.5])], "intercept double, coef array<double>")
    history = series_frame(spark, list(range(1, 8)))
    got = [r.Linear_Reg for r in predict_linear(model, history, [], "trips", horizon=9).orderBy("Date").collect()]
    assert got == pytest.approx([1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 1.75, 2.0])


def test_linear_fit_matches_numpy_and_per_key(spark):
    rng = np.random.default_rng(3)
    values = (1000 + 100 * np.sin(np.arange(200) / 3) + rng.normal(0, 20, 200)).round().astype(int).tolist()
    one = series_frame(spark, values)
    feats = feature_matrix(one, [])
    fitted = fitted_values(feats, fit_linear(feats, []), []).orderBy("date").toPandas()
    pdf = feats.orderBy("date").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.drop(columns=["date", "target"]).to_numpy(float)])
    beta = np.linalg.lstsq(x, pdf["target"].to_numpy(float), rcond=None)[0]
    assert np.allclose(fitted["fitted"].to_numpy(), x @ beta, rtol=1e-8, atol=1e-6)
    assert abs((fitted["target"] - fitted["fitted"]).sum()) < 1e-6
    keyed = feature_matrix(one.withColumn("k", F.lit("z")).unionByName(
        series_frame(spark, values[::-1]).withColumn("k", F.lit("y"))), ["k"])
    per_key = fitted_values(keyed, fit_linear(keyed, ["k"]), ["k"]).where("k = 'z'").orderBy("date").toPandas()
    assert np.allclose(per_key["fitted"].to_numpy(), fitted["fitted"].to_numpy(), rtol=1e-8, atol=1e-6)


def test_forecast_metrics(spark):
    df = spark.createDataFrame([(100, 110.0), (0, 5.0), (200, 180.0)], "Real_Data long, M double")
    r = forecast_metrics(df, ["M"]).collect()[0]
    assert (r.n_scored, r.RMSE, r.MAE, r.MAPE) == (3, pytest.approx(13.2288, abs=1e-4), pytest.approx(11.6667, abs=1e-4), pytest.approx(10.0))
    zero = forecast_metrics(spark.createDataFrame([(0, 1.0)], "Real_Data long, M double"), ["M"]).collect()[0]
    assert zero.MAPE is None


def test_histogram_matches_numpy(spark):
    values = [1.0, 1.5, 2.0, 2.0, 3.25, 7.0, 7.0, 9.5, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = histogram(df, "v", 36).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=36)
    assert [r["count"] for r in out] == counts.tolist()
    assert [r.bin_start for r in out] == pytest.approx(edges[:-1].tolist())
    density, _ = np.histogram(values, bins=36, density=True)
    assert [r.density for r in out] == pytest.approx(density.tolist())
    same = histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 4).collect()
    assert sum(r["count"] for r in same) == 2


def test_kde_matches_brute_force(spark):
    values = np.array([1.0, 2.0, 2.5, 4.0, 7.0])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    out = gaussian_kde(df, "v", points=50).orderBy("point").toPandas()
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 50)
    want = np.exp(-0.5 * ((x[:, None] - values[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.allclose(out["x"].to_numpy(), x)
    assert np.allclose(out["density"].to_numpy(), want)


def test_sarimax_statuses_and_values(spark):
    """A usual series, a short one, one with a day at zero and one without its first month."""
    from fareline.operators.forecast import sarimax

    rng = np.random.default_rng(7)
    y = 500 * np.exp(0.2 * np.sin(2 * np.pi * np.arange(365) / 7) + rng.normal(0, 0.03, 365))
    bad = y.copy()
    bad[5] = 0
    frames = [series_frame(spark, v.round().astype(int).tolist()).withColumn("k", F.lit(k)) for k, v in enumerate((y, y[:10], bad, y[30:]))]
    rows = sarimax(reduce(DataFrame.unionByName, frames), ["k"]).toPandas()
    assert rows.groupby("k")["status"].agg(["first", "size"]).to_records().tolist() == [(0, "ok", 60), (1, "too_short", 60), (2, "non_positive", 60), (3, "ok", 60)]
    values = rows[rows.status == "ok"]["ARIMA"]
    assert values.between(300, 900).all() and rows[rows.status != "ok"]["ARIMA"].isna().all()


def simulated_demand(c, days: int, holiday: float, seed: int):
    """A series of the model with coefficients ``c``, and its regressor."""
    from fareline.operators.sarima import _lag_weights

    rng = np.random.default_rng(seed)
    past, shocks = (weights[0] for weights in _lag_weights(np.array([c])))
    e, w = rng.normal(size=days + 500) * 0.05, np.zeros(days + 500)
    for t in range(9, days + 500):
        w[t] = past @ w[t - 9 : t][::-1] + shocks @ e[t - 8 : t + 1][::-1]
    x = (rng.random(days) < 0.03).astype(float)
    return 6 + np.cumsum(w[-days:]) + holiday * x, x


DEMAND_MODELS = [(0.3, 0.2, -0.6, 0.9, -0.7), (0.5, 0.1, -0.95, 0.98, -0.9), (-0.4, -0.3, 0.5, -0.2, 0.3), (0.0, 0.0, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize("c", DEMAND_MODELS)
def test_likelihood_equals_the_dense_normal_density(c):
    from fareline.operators.sarima import _lag_weights, evaluate

    y, x = simulated_demand(c, 150, -0.2, 1)
    w = np.diff(y + 0.1 * x)
    past, shocks = (weights[0] for weights in _lag_weights(np.array([c])))
    response = np.zeros(5000)  # of w to a single shock
    for j in range(5000):
        response[j] = (shocks[j] if j < 9 else 0.0) + sum(past[k] * response[j - 1 - k] for k in range(min(9, j)))
    lags = np.array([response[: 5000 - k] @ response[k:] for k in range(len(w))]) * 0.004
    covariance = lags[np.abs(np.subtract.outer(np.arange(len(w)), np.arange(len(w))))]
    density = -0.5 * (len(w) * math.log(2 * math.pi) + np.linalg.slogdet(covariance)[1] + w @ np.linalg.solve(covariance, w))
    assert evaluate(np.array(c), -0.1, y, x, 0.004).log_likelihood == pytest.approx(density, abs=1e-5)


@pytest.mark.parametrize("c", DEMAND_MODELS)
def test_fit_is_at_the_top_of_the_likelihood(c):
    from fareline.operators.sarima import evaluate, fit

    y, x = simulated_demand(c, 365, -0.3, 2)
    best, _, again = fit([(y, x), (y[:200], x[:200]), (y, x)])
    assert again == best
    assert best.log_likelihood >= evaluate(np.array(c), -0.3, y, x, 0.05**2).log_likelihood
    assert best.holiday == pytest.approx(-0.3, abs=0.05)
    for i in range(6):
        for change in (-0.01, 0.01):
            near = np.array(best[:6])
            near[i] += change
            if abs(near[1]) < 1 and near[0] + near[1] < 1 and near[1] - near[0] < 1 and abs(near[2:5]).max() < 1:
                assert evaluate(near[:5], near[5], y, x, best.sigma2).log_likelihood <= best.log_likelihood + 0.1


def test_fit_from_sums_equals_the_fit_over_all_rows(spark, sf0001):
    from fareline.operators.forecast import fit_from_sums, fit_linear
    from fareline.operators.timeseries import FEATURES
    from fareline.plans.forecasting import calendar_feature_matrix

    features = calendar_feature_matrix(spark, sf0001).withColumn("k", F.lit(1))
    rows = features.toPandas()
    fits = [fit(*args).first() for fit, args in ((fit_linear, (features, ["k"])), (fit_from_sums, (features, ["k"], FEATURES, "target")))]
    fitted = [f.intercept + rows[FEATURES].to_numpy(float) @ np.array(f.coef) for f in fits]
    assert fitted[1] == pytest.approx(fitted[0], rel=1e-8)


def test_sarimax_per_key_equals_single(spark):
    from fareline.operators.forecast import sarimax

    rng = np.random.default_rng(5)
    vals = (200 * np.exp(rng.normal(0, 0.05, 120))).round().astype(int).tolist()
    one = series_frame(spark, vals)
    single = [r.ARIMA for r in sarimax(one, []).orderBy("Date").collect()]
    two = one.withColumn("k", F.lit(1)).unionByName(series_frame(spark, vals[::-1]).withColumn("k", F.lit(2)))
    keyed = [r.ARIMA for r in sarimax(two, ["k"]).where("k = 1").orderBy("Date").collect()]
    assert keyed == pytest.approx(single)
    assert len(single) == 60


def test_partitioning_does_not_change_kpis(spark, sf001):
    from fareline.plans.kpis import keyed_clean_trips

    trips = keyed_clean_trips(spark, sf001)
    a = kpi(trips, ["date"]).orderBy("date").collect()
    b = kpi(trips.repartition(3), ["date"]).orderBy("date").collect()
    assert [(r.date, r.trips, r.duration_p50) for r in a] == [(r.date, r.trips, r.duration_p50) for r in b]


def test_approx_quantile_rank_error(spark, sf001):
    from fareline.plans.kpis import approx_kpi_daily, keyed_clean_trips

    approx = {r.date: r.duration_p95 for r in approx_kpi_daily(spark, sf001).collect()}
    durations = keyed_clean_trips(spark, sf001).groupBy("date").agg(F.collect_list("trip_duration").alias("d")).collect()
    for r in durations:
        d = np.sort(np.array(r.d))
        n = len(d)
        target = 0.95 * (n - 1)
        ranks = np.nonzero(d == approx[r.date])[0]
        # Below 50 rows no single value may lie within 0.01 n ranks; nearest rank is the best possible.
        assert len(ranks) and min(abs(ranks - target)) <= max(0.01 * n, 0.5) + 1e-9




def _numpy_quantile(values, q):
    vals = np.sort(np.array([v for v in values if v is not None], dtype=float))
    return None if len(vals) == 0 else float(np.quantile(vals, q))


def _quantile_input(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(6):
        n = [1, 2, 5, 400, 3000, 0][g]
        for k in range(n):
            # Ties (rounded values) and NULLs in every group but the tiny ones.
            v = None if (n > 5 and k % 17 == 0) else float(round(rng.gamma(2.0, 3.0), 1 if g == 3 else 6))
            rows.append((g, v))
    rows.append((5, None))
    return spark.createDataFrame(rows, "g int, v double"), rows


def test_exact_quantiles_match_numpy(spark):
    from fareline.operators.quantiles import bracket_aggregates, exact_quantiles, quantile_name

    df, rows = _quantile_input(spark)
    qs = [0.0, 0.25, 0.5, 0.95, 1.0]
    brackets = df.groupBy("g").agg(*bracket_aggregates({"v": qs}, accuracy=100))
    got = {r.g: r for r in exact_quantiles(df, ["g"], brackets, {"v": qs}).collect()}
    for g in range(6):
        values = [v for gg, v in rows if gg == g]
        for i, q in enumerate(qs):
            want = _numpy_quantile(values, q)
            have = got[g][quantile_name("v", i)] if g in got else None
            if want is None:
                assert have is None
            else:
                assert have == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_exact_quantiles_recover_from_missed_brackets(spark):
    from fareline.operators.quantiles import bracket_aggregates, exact_quantiles, quantile_name

    df, rows = _quantile_input(spark)
    qs = [0.5, 0.95]
    # Brackets pinned at each group's maximum miss every rank below it, so the fallback must answer.
    wrong = df.groupBy("g").agg(*bracket_aggregates({"v": qs})).withColumn(
        "__b_v", F.transform("__b_v", lambda _: F.lit(1e9))
    )
    got = {r.g: r for r in exact_quantiles(df, ["g"], wrong, {"v": qs}).collect()}
    for g in range(5):
        values = [v for gg, v in rows if gg == g]
        for i, q in enumerate(qs):
            assert got[g][quantile_name("v", i)] == pytest.approx(_numpy_quantile(values, q), rel=1e-12)


def test_kpi_quantiles_equal_percentile(spark, sf001):
    from fareline.plans.kpis import kpi_input

    trips = kpi_input(spark, sf001)
    got = {r.date: r for r in kpi(trips, ["date"]).collect()}
    want = trips.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.percentile("trip_duration", [0.5, 0.95]).alias("d"),
        F.percentile("avg_speed", 0.5).alias("s"),
        F.percentile("trip_distance", 0.5).alias("x"),
    )
    for r in want.collect():
        g = got[r.date]
        assert (g.duration_p50, g.duration_p95) == (pytest.approx(r.d[0], rel=1e-12), pytest.approx(r.d[1], rel=1e-12))
        assert g.speed_p50 == pytest.approx(r.s, rel=1e-12)
        assert g.distance_p50 == pytest.approx(r.x, rel=1e-12)


def test_kpi_quantiles_with_one_hot_key(spark):
    rng = np.random.default_rng(11)
    week = dt.date(2019, 1, 7)
    rows = []
    for k in range(3000):
        # Made-up trips: key 0 holds a third of all rows; speeds are continuous, durations tie often.
        month = "2019-01" if k % 3 == 0 else f"2019-{2 + k % 10:02d}"
        duration = None if k % 97 == 0 else float(rng.integers(1, 40))
        speed = float(rng.gamma(3.0, 4.0))
        rows.append((month, week, duration, 1.0, speed, 10.0, 1.0, float(round(rng.gamma(2.0, 1.5), 2))))
    schema = "month string, week_start date, trip_duration double, VendorID float, avg_speed double, total_amount float, passenger_count float, trip_distance double"
    df = spark.createDataFrame(rows, schema)
    got = {r.month: r for r in kpi(df, ["month"]).collect()}
    want = df.groupBy("month").agg(
        F.percentile("trip_duration", [0.5, 0.95]).alias("d"),
        F.percentile("avg_speed", 0.5).alias("s"),
        F.percentile("trip_distance", 0.5).alias("x"),
        F.count(F.lit(1)).alias("n"),
    )
    for r in want.collect():
        g = got[r.month]
        assert g.trips == r.n
        assert g.duration_p50 == pytest.approx(r.d[0], rel=1e-12)
        assert g.duration_p95 == pytest.approx(r.d[1], rel=1e-12)
        assert g.speed_p50 == pytest.approx(r.s, rel=1e-12)
        assert g.distance_p50 == pytest.approx(r.x, rel=1e-12)


def test_approximate_quantiles_keep_their_rank_in_groups_of_any_size(spark):
    from fareline.operators.kpi import _quantiles

    sizes = [1, 2, 3, 10, 49, 50, 101, 999, 12000]
    df = spark.createDataFrame([(n, float(i)) for n in sizes for i in range(n)], "n long, v double")
    for row in df.groupBy("n").agg(_quantiles("v", [0.5, 0.95], 10000).alias("q")).collect():
        for q, value in zip((0.5, 0.95), row.q):
            assert abs(value - q * (row.n - 1)) <= max(0.5, 0.01 * row.n)


def test_exact_quantiles_count_nan_as_greatest(spark):
    from fareline.operators.quantiles import bracket_aggregates, exact_quantiles, quantile_name

    nan = float("nan")
    df = spark.createDataFrame([(0, float(i)) for i in range(9)] + [(0, nan)] * 12 + [(1, nan)], "g int, v double")
    brackets = df.groupBy("g").agg(*bracket_aggregates({"v": [0.25, 0.95]}))
    got = {r.g: r for r in exact_quantiles(df, ["g"], brackets, {"v": [0.25, 0.95]}).collect()}
    assert got[0][quantile_name("v", 0)] == 5.0
    assert all(math.isnan(got[g][quantile_name("v", i)]) for g, i in ((0, 1), (1, 0), (1, 1)))


def test_brackets_come_from_the_sketch_that_is_fast_to_fill(spark):
    from fareline.operators.quantiles import bracket_aggregates

    plan = spark.range(9).selectExpr("id", "double(id) AS v").groupBy("id").agg(*bracket_aggregates({"v": [0.5]}))
    assert "percentile_approx" not in plan._jdf.queryExecution().toString()
