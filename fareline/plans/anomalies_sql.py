"""DuckDB statements that state what the anomaly jobs return (an independent check)."""

from __future__ import annotations

from fareline.plans.cleaning_sql import clean_trips_cte
from fareline.plans.kpis_sql import _base

_LABELLED = """  SELECT *, abs(z_trips) > 3 AS anomaly_volume, z_speed < -3 AS anomaly_congestion, z_rev_mile > 3 AS anomaly_price,
         coalesce(nullif(concat_ws(', ',
             CASE WHEN abs(z_trips) > 3 AND z_trips > 0 THEN 'High Demand' END,
             CASE WHEN abs(z_trips) > 3 AND NOT z_trips > 0 THEN 'Low Demand' END,
             CASE WHEN z_speed < -3 THEN 'Traffic Jam' END,
             CASE WHEN z_rev_mile > 3 THEN 'High Price' END), ''), 'Normal') AS anomaly_type
"""


def _scored(keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    part = "".join(f"{c}, " for c in keys)

    def z(col: str) -> str:
        w = f"OVER (PARTITION BY {part}dow, hour)"
        return (
            f"CASE WHEN stddev_samp({col}) {w} IS NULL OR stddev_samp({col}) {w} = 0 "
            f"OR min({col}) {w} = max({col}) {w} THEN 0.0 "
            f"ELSE ({col} - avg({col}) {w}) / stddev_samp({col}) {w} END"
        )

    return (
        _base()
        + f""", hourly AS (
  SELECT {k}date, hour, count(VendorID) AS trips, avg(avg_speed) AS speed_mean,
         sum(CAST(total_amount AS DOUBLE)) AS total_money, sum(trip_distance) AS distance_sum
  FROM keyed GROUP BY {k}date, hour),
rated AS (
  SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS dow,
         CASE WHEN distance_sum IS NULL OR distance_sum = 0 THEN 0.0 ELSE total_money / distance_sum END AS revenue_per_mile
  FROM hourly),
scored AS (
  SELECT *, {z('CAST(trips AS DOUBLE)')} AS z_trips, {z('speed_mean')} AS z_speed, {z('revenue_per_mile')} AS z_rev_mile
  FROM rated),
labelled AS (
{_LABELLED}  FROM scored)
"""
    )


# Every hour of 2019 with z-scores against its weekday and hour.
SEASONAL_ZSCORES_SQL = _scored([]) + (
    "SELECT date, dow, hour, trips, speed_mean, revenue_per_mile, z_trips, z_speed, z_rev_mile FROM scored"
)

# Every hour with its three flags and label.
HOURLY_ANOMALY_LABELS_SQL = _scored([]) + (
    "SELECT date, hour, z_trips, z_speed, z_rev_mile, anomaly_volume, anomaly_congestion, anomaly_price, anomaly_type FROM labelled"
)

_REPORT = "date, dow, hour, trips, speed_mean, revenue_per_mile, z_trips, z_speed, z_rev_mile, anomaly_type"

# Hours with at least one anomaly label.
HOURLY_ANOMALY_REPORT_SQL = _scored([]) + f"SELECT {_REPORT} FROM labelled WHERE anomaly_type <> 'Normal'"

# The same per pickup zone.
ZONE_HOURLY_ANOMALIES_SQL = _scored(["PULocationID"]) + (
    f"SELECT PULocationID, {_REPORT} FROM labelled WHERE anomaly_type <> 'Normal'"
)

# Hours of the first two months of 2020 that depart from the same weekday and hour of 2019.
NEW_MONTH_ALERTS_SQL = f"""WITH history AS ({_scored([])} SELECT * FROM rated),
slots AS (
  SELECT dow, hour, avg(trips) AS mt, CASE WHEN min(trips) < max(trips) THEN stddev_samp(trips) END AS st,
    avg(speed_mean) AS ms, CASE WHEN min(speed_mean) < max(speed_mean) THEN stddev_samp(speed_mean) END AS ss,
    avg(revenue_per_mile) AS mr, CASE WHEN min(revenue_per_mile) < max(revenue_per_mile) THEN stddev_samp(revenue_per_mile) END AS sr
  FROM history GROUP BY 1, 2),
seen AS (
  SELECT date, hour, count(*) AS trips, avg(avg_speed) AS speed_mean,
    coalesce(sum(CAST(total_amount AS DOUBLE)) / nullif(sum(trip_distance), 0), 0) AS revenue_per_mile
  FROM (SELECT *, CAST(tpep_pickup_datetime AS DATE) AS date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour
        FROM ({clean_trips_cte(2020)} SELECT * FROM clean WHERE source_month IN ('2020-01', '2020-02')))
  GROUP BY 1, 2),
hours AS (
  SELECT CAST(t AS DATE) AS date, CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) - 1 AS INTEGER) AS dow
  FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-02-29 23:00', INTERVAL 1 HOUR)) AS t)),
scored AS (
  SELECT h.date, h.dow, h.hour, coalesce(trips, 0) AS trips, speed_mean, revenue_per_mile,
    coalesce((coalesce(trips, 0) - mt) / st, 0) AS z_trips, coalesce((speed_mean - ms) / ss, 0) AS z_speed,
    coalesce((revenue_per_mile - mr) / sr, 0) AS z_rev_mile
  FROM hours h LEFT JOIN seen USING (date, hour) LEFT JOIN slots s ON s.dow = h.dow AND s.hour = h.hour),
labelled AS ({_LABELLED} FROM scored)
SELECT {_REPORT} FROM labelled WHERE anomaly_type <> 'Normal'"""
