"""DuckDB statements that state what the daily-series jobs return (an independent check)."""

from __future__ import annotations

from fareline.plans.cleaning_sql import UNIFIED_RAW_TRIPS_SQL
from fareline.plans.kpis_sql import _base


def _series(keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    join_keys = "".join(f"d.{c} = s.{c} AND " for c in keys)
    part = f"PARTITION BY {', '.join('s.' + c for c in keys)} " if keys else ""
    return (
        _base()
        + f""", daily AS (SELECT {k}date, count(VendorID) AS trips_raw FROM keyed GROUP BY {k}date),
bounds AS (SELECT {k}min(date) AS first, max(date) AS last FROM daily {"GROUP BY " + ", ".join(keys) if keys else ""}),
spine AS (SELECT {k}first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
series AS (
  SELECT {"".join(f"s.{c}, " for c in keys)}s.date, CAST(date_diff('day', s.first, s.date) AS INTEGER) AS position,
         d.trips_raw,
         last_value(d.trips_raw IGNORE NULLS) OVER ({part}ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trips
  FROM spine s LEFT JOIN daily d ON {join_keys}d.date = s.date)
"""
    )


# The 2019 daily series on a gap-free calendar, forward-filled.
DAILY_TRIP_SERIES_FILLED_SQL = _series([]) + "SELECT date, position, trips_raw, trips FROM series"

# The same per pickup zone.
ZONE_DAILY_SERIES_SQL = _series(["PULocationID"]) + "SELECT PULocationID, date, position, trips_raw, trips FROM series"


def _holiday(d: str) -> str:
    """Observed US federal holiday test for date expression ``d``."""

    def fixed(x: str, month: int, day: int, from_year: int | None = None) -> str:
        cond = f"(month({x}) = {month} AND day({x}) = {day}"
        if from_year:
            cond += f" AND year({x}) >= {from_year}"
        return cond + ")"

    def observed(month: int, day: int, from_year: int | None = None) -> str:
        wd = f"(isodow({d}) - 1)"
        return (
            f"(({fixed(d, month, day, from_year)} AND {wd} <= 4) "
            f"OR ({wd} = 4 AND {fixed(f'({d} + 1)', month, day, from_year)}) "
            f"OR ({wd} = 0 AND {fixed(f'({d} - 1)', month, day, from_year)}))"
        )

    def nth(month: int, weekday: int, lo: int, hi: int) -> str:
        return f"(month({d}) = {month} AND isodow({d}) - 1 = {weekday} AND day({d}) BETWEEN {lo} AND {hi})"

    return " OR ".join(
        [
            observed(1, 1),
            observed(6, 19, 2021),
            observed(7, 4),
            observed(11, 11),
            observed(12, 25),
            f"({nth(1, 0, 15, 21)} AND year({d}) >= 1986)",
            nth(2, 0, 15, 21),
            nth(5, 0, 25, 31),
            nth(9, 0, 1, 7),
            nth(10, 0, 8, 14),
            nth(11, 3, 22, 28),
        ]
    )


_DAYS = ", ".join(f"CAST(isodow(s.date) - 1 = {i} AS INTEGER) AS day_{i}" for i in range(7))
_MONTHS = ", ".join(f"CAST(month(s.date) = {m} AS INTEGER) AS month_{m}" for m in range(1, 13))

# Training rows of the linear model over the 2019 daily series.
CALENDAR_FEATURE_MATRIX_SQL = _series([]) + f"""
, n AS (SELECT count(*) AS n FROM series)
SELECT s.date, CAST({_holiday('s.date')} AS INTEGER) AS is_holiday, {_DAYS}, {_MONTHS},
       CAST(l.trips AS DOUBLE) AS lag_7, CAST(s.trips AS DOUBLE) AS target
FROM series s, n
LEFT JOIN series l ON l.position = CASE WHEN s.position >= 7 THEN s.position - 7 ELSE n.n - 7 + s.position END
"""


def _baseline(keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    on = "".join(f"t.{c} = h.{c} AND " for c in keys)
    return _series(keys) + f"""
, stats AS (SELECT {k}count(*) AS n, max(date) AS last, least(count(*), 365) AS m FROM series {"GROUP BY " + ", ".join(keys) if keys else ""}),
tail AS (SELECT {"".join(f"s.{c}, " for c in keys)}s.position - (st.n - st.m) AS j, CAST(s.trips_raw AS DOUBLE) AS Baseline
         FROM series s JOIN stats st ON {"".join(f"s.{c} = st.{c} AND " for c in keys)}TRUE
         WHERE s.position >= st.n - st.m),
steps AS (SELECT {k}last, m, unnest(range(0, 60)) AS i FROM stats)
SELECT {"".join(f"h.{c}, " for c in keys)}CAST(h.last + CAST(h.i + 1 AS INTEGER) AS DATE) AS Date, t.Baseline
FROM steps h LEFT JOIN tail t ON {on}t.j = h.i % h.m
"""


# Seasonal-naive 60-day forecast of the 2019 daily series.
FORECAST_BASELINE_SQL = _baseline([])

# The same for every pickup zone.
ZONE_FORECAST_BASELINE_SQL = _baseline(["PULocationID"])

# Raw trips per pickup day of the 2020-01 and 2020-02 files.
DAILY_ACTUAL_COUNTS_SQL = f"""
WITH typed AS ({UNIFIED_RAW_TRIPS_SQL})
SELECT CAST(tpep_pickup_datetime AS DATE) AS Date, count(*) AS Real_Data
FROM typed
WHERE source_month IN ('2020-01', '2020-02') AND strftime(tpep_pickup_datetime, '%Y-%m') = source_month
GROUP BY 1
"""
