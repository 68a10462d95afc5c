"""Each job against its DuckDB statement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from conftest import duck_query, frames_match
from fareline.plans import anomalies, anomalies_sql, charges, charges_sql, cleaning, cleaning_sql, flows, flows_sql, forecasting, forecasting_sql, kpis, kpis_sql

CASES = [
    ("kpi_daily", kpis.kpi_daily, kpis_sql.KPI_DAILY_SQL),
    ("kpi_monthly_pickup", kpis.kpi_monthly_pickup, kpis_sql.KPI_MONTHLY_PICKUP_SQL),
    ("kpi_monthly_dropoff", kpis.kpi_monthly_dropoff, kpis_sql.KPI_MONTHLY_DROPOFF_SQL),
    ("kpi_monthly_payment_type", kpis.kpi_monthly_payment_type, kpis_sql.KPI_MONTHLY_PAYMENT_TYPE_SQL),
    ("kpi_daily_by_vendor", kpis.kpi_daily_by_vendor, kpis_sql.KPI_DAILY_BY_VENDOR_SQL),
    ("kpi_weekly", kpis.kpi_weekly, kpis_sql.KPI_WEEKLY_SQL),
    ("kpi_weekly_exact", kpis.kpi_weekly_exact, kpis_sql.KPI_WEEKLY_EXACT_SQL),
    ("kpi_hourly", kpis.kpi_hourly, kpis_sql.KPI_HOURLY_SQL),
    ("kpi_hourly_exact", kpis.kpi_hourly_exact, kpis_sql.KPI_HOURLY_EXACT_SQL),
    ("kpi_hourly_timeseries", kpis.kpi_hourly_timeseries, kpis_sql.KPI_HOURLY_TIMESERIES_SQL),
    ("daily_revenue_volume", kpis.daily_revenue_volume, kpis_sql.DAILY_REVENUE_VOLUME_SQL),
    ("weekly_duration_band", kpis.weekly_duration_band, kpis_sql.WEEKLY_DURATION_BAND_SQL),
    ("speed_by_hour", kpis.speed_by_hour, kpis_sql.SPEED_BY_HOUR_SQL),
    ("revenue_per_trip_matrix", kpis.revenue_per_trip_matrix, kpis_sql.REVENUE_PER_TRIP_MATRIX_SQL),
    ("trips_matrix", kpis.trips_matrix, kpis_sql.TRIPS_MATRIX_SQL),
    ("payment_revenue_pivot", kpis.payment_revenue_pivot, kpis_sql.PAYMENT_REVENUE_PIVOT_SQL),
    ("pickup_zone_pareto", kpis.pickup_zone_pareto, kpis_sql.PICKUP_ZONE_PARETO_SQL),
    ("top_dropoff_zones", kpis.top_dropoff_zones, kpis_sql.TOP_DROPOFF_ZONES_SQL),
    ("flagged_trips", cleaning.flagged_trips, cleaning_sql.FLAGGED_TRIPS_SQL),
    ("unified_raw_trips", cleaning.unified_raw_trips, cleaning_sql.UNIFIED_RAW_TRIPS_SQL),
    ("trip_quality_report", cleaning.trip_quality_report, cleaning_sql.TRIP_QUALITY_REPORT_SQL),
    ("qa_summary_by_vendor", cleaning.qa_summary_by_vendor, cleaning_sql.QA_SUMMARY_BY_VENDOR_SQL),
    ("clean_trip_lineage_report", cleaning.clean_trip_lineage_report, cleaning_sql.CLEAN_TRIP_LINEAGE_REPORT_SQL),
    ("zone_lookup_current", cleaning.zone_lookup_current, cleaning_sql.ZONE_LOOKUP_CURRENT_SQL),
    ("table_overview", cleaning.table_overview, cleaning_sql.TABLE_OVERVIEW_SQL),
    ("clean_monthly_trips", cleaning.clean_monthly_trips, cleaning_sql.CLEAN_MONTHLY_TRIPS_SQL),
    ("strict_month_audit", cleaning.strict_month_audit, cleaning_sql.STRICT_MONTH_AUDIT_SQL),
    ("validity_counts", cleaning.validity_counts, cleaning_sql.VALIDITY_COUNTS_SQL),
    ("null_profile", cleaning.null_profile, cleaning_sql.NULL_PROFILE_SQL),
    ("seasonal_zscores", anomalies.seasonal_zscores, anomalies_sql.SEASONAL_ZSCORES_SQL),
    ("hourly_anomaly_labels", anomalies.hourly_anomaly_labels, anomalies_sql.HOURLY_ANOMALY_LABELS_SQL),
    ("hourly_anomaly_report", anomalies.hourly_anomaly_report, anomalies_sql.HOURLY_ANOMALY_REPORT_SQL),
    ("zone_hourly_anomalies", anomalies.zone_hourly_anomalies, anomalies_sql.ZONE_HOURLY_ANOMALIES_SQL),
    ("daily_trip_series_filled", forecasting.daily_trip_series_filled, forecasting_sql.DAILY_TRIP_SERIES_FILLED_SQL),
    ("zone_daily_series", forecasting.zone_daily_series, forecasting_sql.ZONE_DAILY_SERIES_SQL),
    ("calendar_feature_matrix", forecasting.calendar_feature_matrix, forecasting_sql.CALENDAR_FEATURE_MATRIX_SQL),
    ("forecast_baseline", forecasting.forecast_baseline, forecasting_sql.FORECAST_BASELINE_SQL),
    ("zone_forecast_baseline", forecasting.zone_forecast_baseline, forecasting_sql.ZONE_FORECAST_BASELINE_SQL),
    ("daily_actual_counts", forecasting.daily_actual_counts, forecasting_sql.DAILY_ACTUAL_COUNTS_SQL),
    ("new_month_alerts", anomalies.new_month_alerts, anomalies_sql.NEW_MONTH_ALERTS_SQL),
    ("overcharged_trips", charges.overcharged_trips, charges_sql.OVERCHARGED_TRIPS_SQL),
    ("unexplained_charges", charges.unexplained_charges, charges_sql.UNEXPLAINED_CHARGES_SQL),
    ("double_reported_trips", flows.double_reported_trips, flows_sql.DOUBLE_REPORTED_TRIPS_SQL),
    ("trips_in_progress", flows.trips_in_progress, flows_sql.TRIPS_IN_PROGRESS_SQL),
    ("zone_pair_flows", flows.zone_pair_flows, flows_sql.ZONE_PAIR_FLOWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, job, sql):
    frames_match(job(spark, sf001), duck_query(sf001, sql))


ODD_CASES = [
    c
    for c in CASES
    if c[0]
    in {
        "kpi_daily",
        "trip_quality_report",
        "qa_summary_by_vendor",
        "clean_trip_lineage_report",
        "kpi_hourly",
        "zone_lookup_current",
        "flagged_trips",
        "strict_month_audit",
        "null_profile",
        "seasonal_zscores",
        "zone_daily_series",
        "forecast_baseline",
        "daily_actual_counts",
        "new_month_alerts",
        "double_reported_trips",
        "trips_in_progress",
        "zone_pair_flows",
    }
]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_odd(spark, odd, name, job, sql):
    frames_match(job(spark, odd), duck_query(odd, sql))
