"""DuckDB statements that state what the KPI jobs and their views return.

Built on the clean-trip WITH clause of ``cleaning_sql``; an independent
check of ``fareline.plans.kpis``.
"""

from __future__ import annotations

from fareline.plans.cleaning_sql import clean_trips_cte

_KEYED = """,
keyed AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS date,
         strftime(tpep_pickup_datetime, '%Y-%m') AS month,
         CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start,
         CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS dow,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour
  FROM clean)
"""

_MEASURES = """count(VendorID) AS trips,
  quantile_cont(trip_duration, 0.5) AS duration_p50,
  quantile_cont(trip_duration, 0.95) AS duration_p95,
  avg(trip_duration) AS duration_mean,
  quantile_cont(avg_speed, 0.5) AS speed_p50,
  avg(avg_speed) AS speed_mean,
  sum(CAST(total_amount AS DOUBLE)) AS total_money,
  avg(passenger_count) AS passenger_mean,
  sum(CAST(passenger_count AS DOUBLE)) AS passenger_sum,
  sum(trip_distance) AS distance_sum,
  quantile_cont(trip_distance, 0.5) AS distance_p50,
  avg(trip_distance) AS distance_mean"""

_MERGED = """sum(trips) AS trips, sum(total_money) AS total_money, sum(passenger_sum) AS passenger_sum,
  sum(distance_sum) AS distance_sum, avg(duration_p50) AS duration_p50, avg(duration_p95) AS duration_p95,
  avg(duration_mean) AS duration_mean, avg(speed_p50) AS speed_p50, avg(speed_mean) AS speed_mean,
  avg(distance_p50) AS distance_p50"""

_MERGED_COLS = (
    "trips, total_money, passenger_sum, distance_sum, duration_p50, duration_p95, "
    "duration_mean, speed_p50, speed_mean, distance_p50"
)

_SHARES = """(t.trips / (SELECT sum(trips) FROM {src})) * 100 AS trip_pct,
  (t.total_money / (SELECT sum(total_money) FROM {src})) * 100 AS money_pct"""

_DAY = "CASE dow WHEN 0 THEN 'Mon' WHEN 1 THEN 'Tue' WHEN 2 THEN 'Wed' WHEN 3 THEN 'Thu' WHEN 4 THEN 'Fri' WHEN 5 THEN 'Sat' ELSE 'Sun' END"


def _base() -> str:
    return clean_trips_cte() + _KEYED


def _kpi_with_shares(keys: list[str]) -> str:
    k = ", ".join(keys)
    return (
        _base()
        + f", g AS (SELECT {k}, {_MEASURES} FROM keyed GROUP BY {k})\n"
        + f"SELECT t.*, {_SHARES.format(src='g')} FROM g AS t"
    )


def _merged(keys: list[str], exact: bool, day: bool) -> str:
    k = ", ".join(keys)
    if exact:
        body = f", g AS (SELECT {k}, {_MERGED_COLS} FROM (SELECT {k}, {_MEASURES} FROM keyed GROUP BY {k}))\n"
    else:
        body = (
            f", parts AS (SELECT month, {k}, {_MEASURES} FROM keyed GROUP BY month, {k}),\n"
            f"g AS (SELECT {k}, {_MERGED} FROM parts GROUP BY {k})\n"
        )
    label = f", {_DAY} AS day" if day else ""
    return _base() + body + f"SELECT t.*{label}, {_SHARES.format(src='g')} FROM g AS t"


# Twelve measures per pickup date with shares of the year.
KPI_DAILY_SQL = _kpi_with_shares(["date"])
# Per pickup month (the table kpi_build returns).
KPI_MONTHLY_SQL = _kpi_with_shares(["month"])
KPI_MONTHLY_PICKUP_SQL = _kpi_with_shares(["month", "PULocationID"])
KPI_MONTHLY_DROPOFF_SQL = _kpi_with_shares(["month", "DOLocationID"])
KPI_MONTHLY_PAYMENT_TYPE_SQL = _kpi_with_shares(["month", "payment_type"])
KPI_DAILY_BY_VENDOR_SQL = _kpi_with_shares(["date", "VendorID"])
# Weekly and weekday-by-hour tables merged from monthly parts, and their exact forms.
KPI_WEEKLY_SQL = _merged(["week_start"], exact=False, day=False)
KPI_WEEKLY_EXACT_SQL = _merged(["week_start"], exact=True, day=False)
KPI_HOURLY_SQL = _merged(["dow", "hour"], exact=False, day=True)
KPI_HOURLY_EXACT_SQL = _merged(["dow", "hour"], exact=True, day=True)

# Trips, mean speed, money and distance per date and hour.
KPI_HOURLY_TIMESERIES_SQL = _base() + """
SELECT date, hour, count(VendorID) AS trips, avg(avg_speed) AS speed_mean,
       sum(CAST(total_amount AS DOUBLE)) AS total_money, sum(trip_distance) AS distance_sum
FROM keyed GROUP BY date, hour
"""

DAILY_REVENUE_VOLUME_SQL = _base() + """
SELECT date, count(VendorID) AS trips, sum(CAST(total_amount AS DOUBLE)) AS revenue FROM keyed GROUP BY date
"""

WEEKLY_DURATION_BAND_SQL = _base() + f"""
, parts AS (SELECT month, week_start, {_MEASURES} FROM keyed GROUP BY month, week_start)
SELECT week_start, avg(duration_p50) AS duration_p50, avg(duration_p95) AS duration_p95
FROM parts GROUP BY week_start
"""

SPEED_BY_HOUR_SQL = _base() + f"""
, parts AS (SELECT month, dow, hour, {_MEASURES} FROM keyed GROUP BY month, dow, hour),
slots AS (SELECT dow, hour, avg(speed_mean) AS speed_mean FROM parts GROUP BY dow, hour)
SELECT hour, avg(speed_mean) AS speed_mean FROM slots GROUP BY hour
"""


def _matrix(value: str, typ: str) -> str:
    cols = ", ".join(f"CAST(max(CASE WHEN hour = {h} THEN v END) AS {typ}) AS h{h:02d}" for h in range(24))
    return (
        _base()
        + f""", parts AS (SELECT month, dow, hour, {_MEASURES} FROM keyed GROUP BY month, dow, hour),
slots AS (SELECT dow, hour, {_MERGED} FROM parts GROUP BY dow, hour)
SELECT dow, {_DAY} AS day, {cols}
FROM (SELECT dow, hour, {value} AS v FROM slots) GROUP BY dow ORDER BY dow
"""
    )


REVENUE_PER_TRIP_MATRIX_SQL = _matrix("total_money / trips", "DOUBLE")
TRIPS_MATRIX_SQL = _matrix("trips", "BIGINT")

PAYMENT_REVENUE_PIVOT_SQL = _base() + """
SELECT month,
  sum(CASE WHEN payment_type = 0 THEN CAST(total_amount AS DOUBLE) END) AS unknown,
  sum(CASE WHEN payment_type = 1 THEN CAST(total_amount AS DOUBLE) END) AS credit_card,
  sum(CASE WHEN payment_type = 2 THEN CAST(total_amount AS DOUBLE) END) AS cash,
  sum(CASE WHEN payment_type = 3 THEN CAST(total_amount AS DOUBLE) END) AS no_charge,
  sum(CASE WHEN payment_type = 4 THEN CAST(total_amount AS DOUBLE) END) AS dispute
FROM keyed GROUP BY month
"""


def _pareto(key: str, top_n: int | None) -> str:
    limit = f"WHERE rank <= {int(top_n)}" if top_n else ""
    return (
        _base()
        + f""", counts AS (SELECT {key}, count(VendorID) AS trips FROM keyed GROUP BY {key}),
zl AS (SELECT LocationID, Zone FROM (
  SELECT *, row_number() OVER (PARTITION BY LocationID ORDER BY pos DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM zone_lookup)) WHERE rn = 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, {key}) AS INTEGER) AS rank, {key}, trips,
         (sum(trips) OVER (ORDER BY trips DESC, {key} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          / (SELECT sum(trips) FROM counts)) * 100 AS cumulative_pct
  FROM counts)
SELECT rank, {key}, trips, cumulative_pct, zl.Zone AS zone_name
FROM ranked LEFT JOIN zl ON zl.LocationID = ranked.{key} {limit}
"""
    )


PICKUP_ZONE_PARETO_SQL = _pareto("PULocationID", None)
DROPOFF_ZONE_PARETO_SQL = _pareto("DOLocationID", None)
TOP_PICKUP_ZONES_SQL = _pareto("PULocationID", 50)
TOP_DROPOFF_ZONES_SQL = _pareto("DOLocationID", 50)
