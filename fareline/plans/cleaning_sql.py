"""DuckDB statements that state what the cleaning queries return.

They read views named like the raw tables (``trip_records``,
``trip_records_legacy``, ``zone_lookup``) and serve as an independent check
of the Spark jobs in ``fareline.plans.cleaning``.
"""

from __future__ import annotations

# Single-precision columns of the typed trip schema.
_FLOATS = [
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

_ORDER = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "source_month",
]

_RULES = [
    "qa_dropoff_after_pickup",
    "qa_timedate",
    "qa_duration",
    "qa_distance",
    "qa_speed",
    "qa_payment_type",
    "qa_total_amount",
    "qa_tip_amount",
    "qa_non_neg_amount",
    "qa_locationID",
    "qa_ratecodeID",
    "qa_vendorID",
    "qa_passenger_count",
]


def _isnan(expr: str) -> str:
    # A text test: DuckDB may fold isnan() to false from Parquet statistics that ignore NaN.
    return f"(lower(CAST({expr} AS VARCHAR)) IN ('nan', '-nan'))"


def _typed_select(table: str, text_times: bool, has_airport_fee: bool) -> str:
    cols = []
    for c in _ORDER:
        if c == "airport_fee" and not has_airport_fee:
            cols.append("CAST(NULL AS REAL) AS airport_fee")
        elif c in _FLOATS:
            cols.append(f"CASE WHEN {_isnan(c)} THEN NULL ELSE CAST({c} AS REAL) END AS {c}")
        elif c.startswith("tpep_") and text_times:
            cols.append(f"strptime({c}, '%Y-%m-%d %H:%M:%S') AS {c}")
        elif c.startswith("tpep_"):
            cols.append(f"CAST({c} AS TIMESTAMP) AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


# Both layouts in the typed schema, one row per raw row.
UNIFIED_RAW_TRIPS_SQL = (
    _typed_select("trip_records", False, True)
    + "\nUNION ALL\n"
    + _typed_select("trip_records_legacy", True, False)
)

_FILLED = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       coalesce(passenger_count, 1) AS passenger_count, trip_distance,
       coalesce(RatecodeID, 1) AS RatecodeID, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, coalesce(congestion_surcharge, 0) AS congestion_surcharge,
       coalesce(airport_fee, 0) AS airport_fee, source_month
FROM typed WHERE source_month LIKE '{year}-%'
"""

_MEASURED = """
SELECT *, coalesce(CASE WHEN trip_duration > 0 AND NOT isnan(trip_distance / (trip_duration / 60))
                        THEN trip_distance / (trip_duration / 60)
                        WHEN trip_duration > 0 THEN NULL ELSE 0 END, 0) AS avg_speed
FROM (SELECT *, (date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6) / 60 AS trip_duration
      FROM {src})
"""

_FLAGS = ("""
SELECT *, {all_rules} AS is_valid_trip FROM (
SELECT *,
  coalesce(trip_duration > 0, false) AS qa_dropoff_after_pickup,
  coalesce(tpep_pickup_datetime >= strptime(source_month || '-01', '%Y-%m-%d')
           AND tpep_pickup_datetime < strptime(source_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, false) AS qa_timedate,
  coalesce(trip_duration > 0 AND trip_duration < 600, false) AS qa_duration,
  coalesce(CASE WHEN """ + _isnan("trip_distance") + """ THEN false ELSE
           trip_distance > 0 OR (trip_distance = 0 AND total_amount > 0) END, false) AS qa_distance,
  coalesce(avg_speed >= 0 AND avg_speed <= 70, false) AS qa_speed,
  coalesce(payment_type >= 0 AND payment_type <= 4, false) AS qa_payment_type,
  coalesce(total_amount > 0 AND total_amount < 1000, false) AS qa_total_amount,
  coalesce(tip_amount >= 0 AND tip_amount <= total_amount, false) AS qa_tip_amount,
  coalesce(fare_amount >= 0 AND extra >= 0 AND mta_tax >= 0 AND improvement_surcharge >= 0
           AND tolls_amount >= 0 AND congestion_surcharge >= 0 AND airport_fee >= 0, false) AS qa_non_neg_amount,
  coalesce(PULocationID > 0 AND PULocationID <= 263 AND DOLocationID > 0 AND DOLocationID <= 265, false) AS qa_locationID,
  coalesce(RatecodeID > 0 AND RatecodeID <= 6, false) AS qa_ratecodeID,
  coalesce(VendorID IN (1, 2, 6, 7), false) AS qa_vendorID,
  coalesce(passenger_count >= 0 AND passenger_count <= 9, false) AS qa_passenger_count
FROM measured)
""").replace("{all_rules}", " AND ".join(_RULES))


def clean_trips_cte(year: int = 2019) -> str:
    """A WITH clause defining ``typed``, ``filled``, ``measured``, ``flagged``,
    ``distinct_flagged`` (with ``copies``) and ``clean`` for one year."""
    return (
        "WITH typed AS (\n" + UNIFIED_RAW_TRIPS_SQL + "\n),\n"
        "filled AS (" + _FILLED.format(year=int(year)) + "),\n"
        "measured AS (" + _MEASURED.format(src="filled") + "),\n"
        "flagged AS (" + _FLAGS + "),\n"
        "grouped AS (SELECT " + ", ".join(_ORDER) + ", count(*) AS copies FROM filled GROUP BY ALL),\n"
        "distinct_measured AS (" + _MEASURED.format(src="grouped") + "),\n"
        "distinct_flagged AS (" + _FLAGS.replace("FROM measured", "FROM distinct_measured") + "),\n"
        "clean AS (SELECT " + ", ".join(_ORDER) + ", trip_duration, avg_speed FROM distinct_flagged WHERE is_valid_trip)\n"
    )


_CLEAN_COLS = ", ".join(_ORDER + ["trip_duration", "avg_speed"])

# Raw trips of 2019 with the thirteen standard flags and validity.
FLAGGED_TRIPS_SQL = clean_trips_cte() + f"SELECT {_CLEAN_COLS}, {', '.join(_RULES)}, is_valid_trip FROM flagged"

# Clean trips of 2019: valid rows, each distinct row once.
CLEAN_MONTHLY_TRIPS_SQL = clean_trips_cte() + f"SELECT {_CLEAN_COLS} FROM clean"


def _pct(x: str) -> str:
    return f"round_even(({x})::DOUBLE / total_rows * 100, 2)"


def _qa_summary_sql(by: list[str]) -> str:
    fails = ",\n".join(
        f"sum(CASE WHEN {r} THEN 0 ELSE copies END) AS {r}__fail" for r in _RULES
    )
    pcts = ",\n".join(f"{_pct(r + '__fail')} AS {r}_fail_pct" for r in _RULES)
    keys = ", ".join(by)
    outer_keys = ", ".join("source_month AS month" if k == "source_month" else k for k in by)
    return (
        clean_trips_cte()
        + f"""
SELECT {outer_keys}, total_rows, {pcts},
       (total_rows - distinct_valid)::BIGINT AS total_dropped_count,
       {_pct('total_rows - distinct_valid')} AS total_dropped_pct
FROM (SELECT {keys}, sum(copies)::BIGINT AS total_rows, {fails},
             count(*) FILTER (WHERE is_valid_trip) AS distinct_valid
      FROM distinct_flagged GROUP BY {keys})
"""
    )


# Rule failure percent and dropped rows per file month of 2019.
TRIP_QUALITY_REPORT_SQL = _qa_summary_sql(["source_month"])

# The same per file month and meter vendor.
QA_SUMMARY_BY_VENDOR_SQL = _qa_summary_sql(["source_month", "VendorID"])


def _lineage_sql() -> str:
    fails = ",\n".join(f"sum(CASE WHEN {r} THEN 0 ELSE copies END)::BIGINT AS {r}_fail_rows" for r in _RULES)
    return (
        clean_trips_cte()
        + f"""
SELECT source_month AS month, sum(copies)::BIGINT AS raw_rows, {fails},
       sum(CASE WHEN is_valid_trip THEN 0 ELSE copies END)::BIGINT AS invalid_rows,
       sum(CASE WHEN is_valid_trip THEN copies - 1 ELSE 0 END)::BIGINT AS repeat_rows_removed,
       count(*) FILTER (WHERE is_valid_trip) AS clean_rows
FROM distinct_flagged GROUP BY source_month
"""
    )


# Per file month of 2019: raw rows, failures per rule, invalid rows, repeats removed and clean rows.
CLEAN_TRIP_LINEAGE_REPORT_SQL = _lineage_sql()

# One current row per zone ID: the last stored entry wins.
ZONE_LOOKUP_CURRENT_SQL = """
SELECT LocationID, Borough, Zone, service_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY LocationID ORDER BY pos DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM zone_lookup))
WHERE rn = 1
"""

# Rows and columns of each raw monthly file.
TABLE_OVERVIEW_SQL = """
SELECT source_month, count(*) AS rows, 19 AS n_columns,
       ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
        'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount',
        'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
        'congestion_surcharge', 'airport_fee'] AS column_names
FROM trip_records GROUP BY source_month
UNION ALL
SELECT source_month, count(*) AS rows, 18 AS n_columns,
       ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
        'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount',
        'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
        'congestion_surcharge'] AS column_names
FROM trip_records_legacy GROUP BY source_month
"""


def _flagged_all_years() -> str:
    """WITH clause of every raw row (all file months) with the standard flags."""
    return (
        "WITH typed AS (\n" + UNIFIED_RAW_TRIPS_SQL + "\n),\n"
        "filled AS (" + _FILLED.replace("FROM typed WHERE source_month LIKE '{year}-%'", "FROM typed") + "),\n"
        "measured AS (" + _MEASURED.format(src="filled") + "),\n"
        "flagged AS (" + _FLAGS + ")\n"
    )


# Running rule-failure counts per file month, over every raw row.
STREAMING_QA_COUNTS_SQL = (
    _flagged_all_years()
    + "SELECT source_month AS month, count(*) AS total_rows, "
    + ", ".join(f"count(*) FILTER (WHERE NOT {r}) AS {r}_fail_count" for r in _RULES)
    + ", count(*) FILTER (WHERE NOT is_valid_trip) AS invalid_count FROM flagged GROUP BY source_month"
)


def _nn(c: str) -> str:
    return f"(CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END)"


_LEGACY_COLUMNS = [c for c in _ORDER if c not in ("airport_fee", "source_month")]
_NEW_COLUMNS = [c for c in _ORDER if c != "source_month"]


def _original(table: str, text_times: bool, has_airport_fee: bool, month: str) -> str:
    cols = []
    for c in _ORDER:
        if c == "airport_fee" and not has_airport_fee:
            cols.append("CAST(NULL AS DOUBLE) AS airport_fee")
        elif c.startswith("tpep_"):
            cols.append(f"strptime({c}, '%Y-%m-%d %H:%M:%S') AS {c}" if text_times else f"CAST({c} AS TIMESTAMP) AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table} WHERE source_month = '{month}'"


def _strict_cte(month: str) -> str:
    speed = "trip_distance / (trip_duration / 60)"
    finite = f"(CASE WHEN trip_duration = 0 OR lower(CAST({speed} AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') THEN NULL ELSE {speed} END)"
    return f"""WITH raw AS (
{_original('trip_records', False, True, month)}
UNION ALL
{_original('trip_records_legacy', True, False, month)}
),
m AS (SELECT *, (date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6) / 60 AS trip_duration FROM raw),
f AS (SELECT *, coalesce({finite}, 0) AS avg_speed,
        coalesce({_nn('passenger_count')}, 1) AS pc, coalesce({_nn('RatecodeID')}, 1) AS rc,
        coalesce({_nn('congestion_surcharge')}, 0) AS cs, coalesce({_nn('airport_fee')}, 0) AS af FROM m),
flags AS (SELECT
  coalesce(trip_duration > 0, false) AS qa_dropoff_after_pickup,
  coalesce(tpep_pickup_datetime >= strptime(source_month || '-01', '%Y-%m-%d')
           AND tpep_pickup_datetime < strptime(source_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, false) AS qa_timedate,
  coalesce(trip_duration > 0 AND trip_duration < 300, false) AS qa_duration,
  coalesce({_nn('trip_distance')} > 0, false) AS qa_distance,
  coalesce(avg_speed > 0 AND avg_speed <= 30, false) AS qa_speed,
  coalesce({_nn('payment_type')} >= 0 AND {_nn('payment_type')} <= 6, false) AS qa_payment_type,
  coalesce({_nn('total_amount')} > 0 AND {_nn('total_amount')} < 300, false) AS qa_total_amount,
  coalesce({_nn('tip_amount')} >= 0 AND {_nn('tip_amount')} <= {_nn('fare_amount')}, false) AS qa_tip_amount,
  coalesce({_nn('fare_amount')} > 0 AND {_nn('tip_amount')} >= 0 AND {_nn('extra')} >= 0 AND {_nn('mta_tax')} >= 0
           AND {_nn('improvement_surcharge')} >= 0 AND {_nn('tolls_amount')} >= 0 AND cs >= 0 AND af >= 0, false) AS qa_non_neg_amount,
  coalesce(PULocationID > 0 AND PULocationID <= 263 AND DOLocationID > 0 AND DOLocationID <= 265, false) AS qa_locationID,
  coalesce(rc > 0 AND rc <= 6, false) AS qa_ratecodeID,
  coalesce({_nn('VendorID')} IN (1, 2, 6, 7), false) AS qa_vendorID,
  coalesce(pc > 0 AND pc <= 8, false) AS qa_passenger_count
FROM f),
strict AS (SELECT *, {' AND '.join(_RULES)} AS is_valid_trip FROM flags)
"""


def _strict_audit_sql(month: str) -> str:
    n = int(month.split("-")[1])
    parts = []
    for r in _RULES:
        parts.append(f"count(*) FILTER (WHERE NOT {r}) AS {r}_fail_count")
        parts.append(f"round_even(count(*) FILTER (WHERE NOT {r})::DOUBLE / count(*) * 100, 2) AS {r}_fail_percentage")
    parts.append("count(*) FILTER (WHERE NOT is_valid_trip) AS total_invalid_count")
    parts.append("round_even(count(*) FILTER (WHERE NOT is_valid_trip)::DOUBLE / count(*) * 100, 2) AS total_invalid_percentage")
    return _strict_cte(month) + f"SELECT {n} AS month, {', '.join(parts)} FROM strict HAVING count(*) > 0"


# The strict one-month audit of 2019-01.
STRICT_MONTH_AUDIT_SQL = _strict_audit_sql("2019-01")

# Rows of 2019-01 per strict validity value.
VALIDITY_COUNTS_SQL = _strict_cte("2019-01") + "SELECT is_valid_trip, count(*) AS count FROM strict GROUP BY is_valid_trip"


def _null_profile_sql(month: str) -> str:
    speed = "trip_distance / (trip_duration / 60)"
    filled = {"passenger_count", "RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "airport_fee", "avg_speed"}
    text = {"store_and_fwd_flag", "tpep_pickup_datetime", "tpep_dropoff_datetime"}
    ints = {"PULocationID", "DOLocationID"}

    def missing(c: str) -> str:
        if c == "avg_speed":
            return (
                f"count(*) FILTER (WHERE trip_duration = 0 OR {speed} IS NULL OR lower(CAST({speed} AS VARCHAR)) "
                "IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity'))"
            )
        if c in text or c in ints or c == "trip_duration":
            return f"count(*) FILTER (WHERE {c} IS NULL)"
        return f"count(*) FILTER (WHERE {c} IS NULL OR {_isnan(c)})"

    selects = []
    for table, cols, text_times in (("trip_records", _NEW_COLUMNS, False), ("trip_records_legacy", _LEGACY_COLUMNS, True)):
        times = {
            c: (f"strptime({c}, '%Y-%m-%d %H:%M:%S')" if text_times else f"CAST({c} AS TIMESTAMP)")
            for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")
        }
        src = (
            f"(SELECT *, (date_diff('microsecond', {times['tpep_pickup_datetime']}, {times['tpep_dropoff_datetime']}) / 1e6) / 60 "
            f"AS trip_duration FROM {table} WHERE source_month = '{month}')"
        )
        for c in cols + ["trip_duration", "avg_speed"]:
            after = "0" if c in filled else missing(c)
            selects.append(
                f"SELECT '{c}' AS column_name, {missing(c)} AS nulls_before, {after} AS nulls_after "
                f"FROM {src} HAVING count(*) > 0"
            )
    return "\nUNION ALL\n".join(selects)


# Missing values per column of 2019-01, before and after the fills.
NULL_PROFILE_SQL = _null_profile_sql("2019-01")
