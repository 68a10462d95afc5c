"""DuckDB statements for the jobs in ``charges``."""

from __future__ import annotations

from fareline.plans.cleaning_sql import clean_trips_cte

UNEXPLAINED_CHARGES_SQL = f"""{clean_trips_cte(2019)},
differences AS (SELECT source_month, VendorID, CAST(round(100 * (CAST(total_amount AS DOUBLE) - fare_amount::DOUBLE - extra::DOUBLE - mta_tax::DOUBLE
  - tip_amount::DOUBLE - tolls_amount::DOUBLE - improvement_surcharge::DOUBLE - congestion_surcharge::DOUBLE - airport_fee::DOUBLE)) AS BIGINT) AS difference_cents FROM clean),
counts AS (SELECT source_month, VendorID, difference_cents, count(*) AS trips FROM differences GROUP BY ALL)
SELECT source_month, VendorID, difference_cents, trips, 100 * trips / sum(trips) OVER (PARTITION BY source_month, VendorID) AS trip_pct,
  trips * difference_cents / 100 AS money
FROM counts QUALIFY difference_cents <> 0"""

# The plane through distance and duration, from the covariances within each rate code.
OVERCHARGED_TRIPS_SQL = f"""{clean_trips_cte(2019)},
trips AS (SELECT *, fare_amount::DOUBLE AS f, trip_distance AS d, trip_duration AS m FROM clean),
sums AS (SELECT RatecodeID, avg(f) AS af, avg(d) AS ad, avg(m) AS am, var_pop(d) AS dd, var_pop(m) AS mm, covar_pop(d, m) AS dm,
  covar_pop(f, d) AS fd, covar_pop(f, m) AS fm, min(f) < max(f) AS varied FROM trips GROUP BY 1),
planes AS (SELECT *, dd * mm - dm * dm > 1e-9 * dd * mm AS plane FROM sums),
slopes AS (SELECT *, CASE WHEN plane THEN (fd * mm - fm * dm) / (dd * mm - dm * dm) WHEN dd > 0 THEN fd / dd ELSE 0 END AS per_mile,
  CASE WHEN plane THEN (fm * dd - fd * dm) / (dd * mm - dm * dm) WHEN dd > 0 THEN 0 WHEN mm > 0 THEN fm / mm ELSE 0 END AS per_minute FROM planes),
expected AS (SELECT trips.*, varied, af + per_mile * (d - ad) + per_minute * (m - am) AS expected_fare FROM trips JOIN slopes USING (RatecodeID)),
scored AS (SELECT *, (f - expected_fare) / nullif(stddev_samp(f - expected_fare) OVER (PARTITION BY RatecodeID), 0) AS z_fare FROM expected)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, RatecodeID, trip_distance, trip_duration, fare_amount, expected_fare, z_fare
FROM scored WHERE varied AND z_fare > 3"""
