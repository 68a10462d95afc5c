"""DuckDB statements that state what the fleet and flow jobs return."""

from __future__ import annotations

from fareline.plans.cleaning_sql import ZONE_LOOKUP_CURRENT_SQL, clean_trips_cte

_OTHERS = [
    "RatecodeID", "airport_fee", "avg_speed", "congestion_surcharge", "extra", "fare_amount", "improvement_surcharge", "mta_tax",
    "passenger_count", "payment_type", "source_month", "store_and_fwd_flag", "tip_amount", "tolls_amount", "trip_duration",
]
_DIFFERS = ", ".join(f"CASE WHEN count(DISTINCT {c}) + CAST(count(*) > count({c}) AS INT) > 1 THEN '{c}' END" for c in _OTHERS)

DOUBLE_REPORTED_TRIPS_SQL = f"""{clean_trips_cte()}
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, total_amount,
  count(*) AS reports, [name FOR name IN [{_DIFFERS}] IF name IS NOT NULL] AS differing_columns,
  (count(*) - 1) * CAST(total_amount AS DOUBLE) AS excess_money
FROM clean GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING count(*) > 1"""

TRIPS_IN_PROGRESS_SQL = f"""{clean_trips_cte()},
slots AS (
  SELECT unnest(generate_series(date_trunc('hour', min(tpep_pickup_datetime)),
                                date_trunc('hour', max(tpep_dropoff_datetime) - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS slot
  FROM clean),
pieces AS (
  SELECT slot, greatest(tpep_pickup_datetime, slot) AS a, least(tpep_dropoff_datetime, slot + INTERVAL 1 HOUR) AS b
  FROM slots JOIN clean ON tpep_pickup_datetime < slot + INTERVAL 1 HOUR AND tpep_dropoff_datetime > slot),
busy AS (SELECT slot, sum(date_diff('microsecond', a, b)) / 3.6e9 AS mean_in_progress FROM pieces GROUP BY slot),
counts AS (  -- the largest number is reached where some trip begins
  SELECT t.slot, t.a, count(*) AS n
  FROM (SELECT DISTINCT slot, a FROM pieces) t JOIN pieces p ON p.slot = t.slot AND p.a <= t.a AND p.b > t.a GROUP BY 1, 2)
SELECT CAST(slot AS DATE) AS date, CAST(hour(slot) AS INTEGER) AS hour,
  coalesce(any_value(mean_in_progress), 0) AS mean_in_progress, coalesce(max(n), 0) AS peak_in_progress
FROM slots LEFT JOIN busy USING (slot) LEFT JOIN counts USING (slot) GROUP BY slot"""

ZONE_PAIR_FLOWS_SQL = f"""{clean_trips_cte()},
pairs AS (
  SELECT PULocationID, DOLocationID, count(*) AS trips, median(trip_duration) AS duration_p50,
    median(trip_distance) AS distance_p50, sum(CAST(total_amount AS DOUBLE)) AS total_money
  FROM clean GROUP BY 1, 2),
names AS ({ZONE_LOOKUP_CURRENT_SQL})
SELECT p.PULocationID, p.DOLocationID, a.Zone AS pickup_zone, b.Zone AS dropoff_zone, p.trips, coalesce(r.trips, 0) AS return_trips,
  100.0 * p.trips / sum(p.trips) OVER (PARTITION BY p.PULocationID) AS destination_pct, p.duration_p50, p.distance_p50, p.total_money
FROM pairs p LEFT JOIN pairs r ON r.PULocationID = p.DOLocationID AND r.DOLocationID = p.PULocationID
  LEFT JOIN names a ON a.LocationID = p.PULocationID LEFT JOIN names b ON b.LocationID = p.DOLocationID"""
