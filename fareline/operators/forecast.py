"""Daily demand forecasts for one or many series at once.

* ``seasonal_naive``: step i repeats value i mod |L| of the last
  min(period, n) days, by position (a join of horizon rows to those days).
* ``fit_linear`` / ``predict_linear``: least squares with an intercept on
  calendar indicators and a 7-day lag, solved per series with NumPy inside
  ``groupBy(keys).applyInPandas`` (a series is one row per day).  The
  recursive forecast is a Spark higher-order ``aggregate`` over the
  horizon's array, carrying the history as state.
* ``sarimax``: a seasonal ARIMA per series, fitted with NumPy inside
  ``mapInPandas``, some dozens of series at a time; a series is one row per
  day, never the trips behind it.  ``demand_models`` returns the models.
* ``fit_from_sums``: least squares over any number of rows per key, from
  aggregates that are merged before a small solve.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import sarima
from fareline.operators.timeseries import FEATURES, calendar_columns

_NO_LAG = FEATURES[:-1]

# The Python-side kernels travel with the tasks, so executors need no install of this package.
cloudpickle.register_pickle_by_value(sarima)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def seasonal_naive(series: DataFrame, keys: list[str], value: str, horizon: int = 60, period: int = 365) -> DataFrame:
    """Seasonal-naive forecast over a gap-free series (with ``position``).

    Let L be the last min(period, n) days of a series.  Step i = 0..h-1 is
    dated last date + i + 1 and takes value i mod |L| of L (NULL where that
    day had no value).  A series shorter than the horizon simply cycles.
    """
    stats = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.max("date").alias("__last"))
    stats = stats.withColumn("__m", F.least(F.col("__n"), F.lit(period)))
    tail = (
        series.join(stats, on=keys, how="inner") if keys else series.withColumns(
            {c: stats.select(c).scalar() for c in ("__n", "__m")}
        )
    )
    tail = tail.where(F.col("position") >= F.col("__n") - F.col("__m")).select(
        *keys, (F.col("position") - (F.col("__n") - F.col("__m"))).alias("__j"), F.col(value).cast("double").alias("Baseline")
    )
    steps = stats.select(*keys, "__last", "__m", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("__i"))
    steps = steps.withColumn("__j", F.pmod(F.col("__i"), F.col("__m")))
    out = steps.join(tail, on=keys + ["__j"], how="left")
    return out.select(*keys, F.date_add(F.col("__last"), F.col("__i") + 1).alias("Date"), "Baseline")


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition rows by series so per-series Python work spreads over all cores.

    An explicit partition count keeps adaptive execution from folding the
    (small) series data into one task; the later grouping reuses this
    partitioning, so no second exchange is added.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def _least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Minimum-norm least squares with an intercept, fitted on centred data."""
    mean_x, mean_y = x.mean(axis=0), y.mean()
    beta = np.linalg.lstsq(x - mean_x, y - mean_y, rcond=None)[0]
    return float(mean_y - mean_x @ beta), beta


def fit_linear(features: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares coefficients per series: ``intercept`` and ``coef`` (in ``FEATURES`` order).

    Each series' training rows (one per day, so bounded by its calendar
    length) are solved in one task with NumPy; many series run in parallel.
    The design (weekday and month indicators plus an intercept) is rank
    deficient; the minimum-norm solution of the centred problem is returned,
    and fitted values do not depend on that choice.
    """
    group = keys or ["__series"]
    rows = features if keys else features.withColumn("__series", F.lit(0))
    rows = _spread(rows.select(*group, *FEATURES, "target"), group)
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    out_schema = T.StructType(
        key_fields
        + [T.StructField("intercept", T.DoubleType()), T.StructField("coef", T.ArrayType(T.DoubleType()))]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[FEATURES].to_numpy(dtype=float)
        y = pdf["target"].to_numpy(dtype=float)
        ok = np.isfinite(x).all(axis=1) & np.isfinite(y)
        intercept, beta = _least_squares(x[ok], y[ok])
        out = {c: [pdf[c].iloc[0]] for c in keys}
        out.update(intercept=[intercept], coef=[beta.tolist()])
        return pd.DataFrame(out)

    return rows.groupBy(*group).applyInPandas(solve, schema=out_schema)


def fit_from_sums(rows: DataFrame, keys: list[str], features: list[str], target: str) -> DataFrame:
    """Least squares with an intercept per key: ``intercept`` and ``coef`` (in the order of ``features``).

    Means and covariances are merged from partial aggregates, so a key may
    have any number of rows; only one row per key reaches the solve.  Rows
    with a NULL among ``features`` and ``target`` are left out.  Where
    features depend on each other, fitted values do not depend on the solution chosen.
    """
    columns = [*features, target]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    whole = rows.dropna(subset=columns).select(*keys, *(F.col(c).cast("double").alias(c) for c in columns))
    sums = whole.groupBy(*keys).agg(
        F.array(*(F.avg(c) for c in columns)).alias("means"), F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("covariances")
    )
    key_fields = [f for f in sums.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("intercept", T.DoubleType()), T.StructField("coef", T.ArrayType(T.DoubleType()))])
    upper = np.triu_indices(len(columns))

    def solve(batches):
        for pdf in batches:
            out = pdf[keys].copy()
            fits = []
            for means, covariances in zip(pdf["means"], pdf["covariances"]):
                c = np.zeros((len(columns), len(columns)))
                c[upper] = covariances
                c += np.triu(c, 1).T
                scale = np.sqrt(np.diag(c))[:-1]
                scale[scale == 0] = 1.0
                coef = np.linalg.pinv(c[:-1, :-1] / np.outer(scale, scale), rcond=1e-11, hermitian=True) @ (c[:-1, -1] / scale) / scale
                fits.append((float(means[-1] - np.dot(means[:-1], coef)), coef.tolist()))
            out["intercept"], out["coef"] = [f[0] for f in fits], [f[1] for f in fits]
            yield out

    return sums.mapInPandas(solve, schema)


def _linear_part(coef: str, intercept: str, cols: dict) -> F.Column:
    """intercept + sum of coef[i] * feature i, for every feature but the lag."""
    total = F.col(intercept)
    for i, name in enumerate(_NO_LAG):
        total = total + F.col(coef)[i] * cols[name]
    return total


def fitted_values(features: DataFrame, model: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` and ``fitted`` per training day."""
    joined = features.join(model, on=keys, how="inner") if keys else features.withColumns(
        {"intercept": model.select("intercept").scalar(), "coef": model.select("coef").scalar()}
    )
    cols = {n: F.col(n) for n in _NO_LAG}
    fitted = _linear_part("coef", "intercept", cols) + F.col("coef")[len(_NO_LAG)] * F.col("lag_7")
    return joined.select(*keys, "date", "target", fitted.alias("fitted"))


def predict_linear(model: DataFrame, filled: DataFrame, keys: list[str], value: str = "trips", horizon: int = 60) -> DataFrame:
    """Recursive forecast: from step 8 on, ``lag_7`` is an earlier prediction.

    Per series, the last 7 filled values seed the state; each step appends
    ``a_i + b * state[-7]`` where ``a_i`` is the calendar part of day i and
    ``b`` the lag coefficient.  Unclipped and unrounded.
    """
    last = filled.groupBy(*keys).agg(
        F.max("date").alias("__last"),
        F.max("position").alias("__pmax"),
    )
    hist = filled.join(last, on=keys, how="inner") if keys else filled.withColumns(
        {"__last": last.select("__last").scalar(), "__pmax": last.select("__pmax").scalar()}
    )
    seed = (
        hist.where(F.col("position") > F.col("__pmax") - 7)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("position", F.col(value).cast("double").alias("v")))).alias("__h"))
        .select(*keys, F.transform("__h", lambda x: x["v"]).alias("__seed"))
    )
    steps = last.select(*keys, "__last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("__step"))
    steps = steps.withColumn("Date", F.date_add("__last", F.col("__step")))
    with_model = steps.join(model, on=keys, how="inner") if keys else steps.withColumns(
        {"intercept": model.select("intercept").scalar(), "coef": model.select("coef").scalar()}
    )
    cols = calendar_columns(F.col("Date"))
    with_a = with_model.withColumn("__a", _linear_part("coef", "intercept", cols))
    lag_coef = F.col("coef")[len(_NO_LAG)]
    per_series = with_a.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("__step", "__a", "Date"))).alias("__steps"),
        F.first(lag_coef).alias("__b"),
    )
    per_series = per_series.join(seed, on=keys, how="inner") if keys else per_series.withColumn(
        "__seed", seed.select("__seed").scalar()
    )
    state = F.aggregate(
        F.col("__steps"),
        F.col("__seed"),
        lambda acc, s: F.concat(acc, F.array(s["__a"] + F.col("__b") * F.element_at(acc, -7))),
    )
    preds = per_series.withColumn("__p", F.slice(state, 8, horizon))
    return preds.select(
        *keys,
        F.explode(F.arrays_zip(F.transform("__steps", lambda s: s["Date"]).alias("Date"), F.col("__p").alias("Linear_Reg"))).alias("z"),
    ).select(*keys, "z.Date", "z.Linear_Reg")


def _series_starts(keys: pd.DataFrame) -> np.ndarray:
    """Where a new series starts in sorted rows."""
    before = keys.shift()
    new = ~(keys.eq(before) | (keys.isna() & before.isna())).all(axis=1).to_numpy()
    new[:1] = True
    return new.nonzero()[0]


def _fitted_together(rows: DataFrame, keys: list[str], schema: T.StructType, fit, most: int = 64) -> DataFrame:
    """Apply ``fit`` to lists of up to ``most`` whole series, each in the order of its dates."""

    def run(batches):
        held = None
        for pdf in batches:
            held = pdf if held is None else pd.concat([held, pdf])
            while True:
                new = _series_starts(held[keys])
                if len(new) <= most:
                    break
                yield fit([held.iloc[a:b] for a, b in zip(new[:most], new[1 : most + 1])])
                held = held.iloc[new[most] :]
        if held is not None and len(held):
            new = _series_starts(held[keys])
            yield fit([held.iloc[a:b] for a, b in zip(new, [*new[1:], len(held)])])

    return _spread(rows, keys).sortWithinPartitions(*keys, "date").mapInPandas(run, schema)


# Output schema of the per-series seasonal ARIMA, after the keys.
SARIMAX_FIELDS = [
    T.StructField("Date", T.DateType()),
    T.StructField("ARIMA", T.DoubleType()),
    T.StructField("status", T.StringType()),
]


def sarimax(
    filled: DataFrame,
    keys: list[str],
    value: str = "trips",
    horizon: int = 60,
    mse_factor: float = 0.25,
    include_startup_residual: bool = True,
) -> DataFrame:
    """Seasonal ARIMA of log ``value`` with a holiday regressor, per series.

    Each series (keys, date, value) is fitted by exact maximum likelihood
    with stationary and invertible parameters; the forecast is
    ``exp(log forecast + mse_factor * mse)``.  ``mse`` counts the start-up
    residual of the differenced level when ``include_startup_residual``.
    Spark builds the history and the horizon's holiday regressor; a series
    that is too short or not positive gets NULL forecasts and a ``status``
    saying why, and never fails the job.
    """
    def holiday(d):
        return calendar_columns(d)["is_holiday"].cast("double")

    series = filled if keys else filled.withColumn("__series", F.lit(0))
    group = keys or ["__series"]
    history = series.select(*group, "date", F.col(value).cast("double").alias("y"), holiday(F.col("date")).alias("x"))
    last = series.groupBy(*group).agg(F.max("date").alias("__last"))
    future = last.select(*group, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("__i"), "__last").select(
        *group,
        F.date_add("__last", F.col("__i")).alias("date"),
        F.lit(None).cast("double").alias("y"),
        holiday(F.date_add("__last", F.col("__i"))).alias("x"),
    )
    rows = history.withColumn("__future", F.lit(False)).unionByName(future.withColumn("__future", F.lit(True)))
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + SARIMAX_FIELDS)
    out_cols = [f.name for f in schema.fields]
    params = dict(mse_factor=mse_factor, include_startup_residual=include_startup_residual)

    def fit(series: list[pd.DataFrame]) -> pd.DataFrame:
        past, future = ([pdf[pdf["__future"] == later] for pdf in series] for later in (False, True))
        status = [sarima.series_status(pdf["y"].to_numpy(float)) for pdf in past]
        usable = [i for i, state in enumerate(status) if state == "ok"]
        logs = {i: (np.log(past[i]["y"].to_numpy(float)), past[i]["x"].to_numpy(float)) for i in usable}
        out = []
        models = dict(zip(usable, sarima.fit(list(logs.values())))) if usable else {}
        for i, pdf in enumerate(future):
            values = sarima.forecast(models[i], *logs[i], pdf["x"].to_numpy(float), **params) if i in models else np.full(len(pdf), np.nan)
            if status[i] == "ok" and not np.all(np.isfinite(values)):
                status[i], values = "failed", np.full(len(pdf), np.nan)
            out.append(pdf[keys].assign(Date=pdf["date"], ARIMA=[None if np.isnan(v) else v for v in values], status=status[i]))
        return pd.concat(out)[out_cols]

    return _fitted_together(rows, group, schema, fit)


def demand_models(series: DataFrame, keys: list[str], value: str = "trips") -> DataFrame:
    """The seasonal ARIMA of log ``value`` per series: its coefficients, variance and log likelihood.

    ``series`` has a row per key and ``date``, without gaps.  A series that is
    too short or not positive has no row.
    """
    is_holiday = calendar_columns(F.col("date"))["is_holiday"].cast("double")
    rows = series.select(*keys, "date", F.col(value).cast("double").alias("y"), is_holiday.alias("x"))
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField(name, T.DoubleType()) for name in sarima.Model._fields])

    def fit(series: list[pd.DataFrame]) -> pd.DataFrame:
        usable = [pdf for pdf in series if sarima.series_status(pdf["y"].to_numpy(float)) == "ok"]
        models = sarima.fit([(np.log(pdf["y"].to_numpy(float)), pdf["x"].to_numpy(float)) for pdf in usable]) if usable else []
        out = pd.DataFrame(models, columns=sarima.Model._fields, dtype=float)
        for c in keys:
            out[c] = [pdf[c].iloc[0] for pdf in usable]
        return out[[f.name for f in schema.fields]]

    return _fitted_together(rows, keys, schema, fit)
