"""KPI tables merged from stored months, and the comparison of raw months."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.functions.columns import calendar_keys
from fareline.operators.quality import clean
from fareline.plans import kpis
from fareline.plans.drift import column_profile, largest_gap, month_drift_report
from fareline.plans.month_parts import build_year, merged_table, refresh_month
from fareline.plans.tables import month_raw_trips, raw_trips, year_raw_trips

APPROXIMATE = {"duration_p50": ("trip_duration", 0.5), "duration_p95": ("trip_duration", 0.95), "speed_p50": ("avg_speed", 0.5), "distance_p50": ("trip_distance", 0.5)}


def within_rank_bounds(values: np.ndarray, got: float, q: float) -> bool:
    values = np.sort(values)
    rank, slack = q * (len(values) - 1), max(0.01 * len(values), 0.5)
    first, last = np.searchsorted(values, got, "left"), np.searchsorted(values, got, "right") - 1
    return first <= last and first <= rank + slack and last >= rank - slack


def check_tables(spark, raw, out_dir):
    trips = calendar_keys(clean(raw)).persist()
    for table, build in (("kpi_hourly", kpis.hourly_table), ("kpi_weekly", kpis.weekly_table)):
        keys = ["dow", "hour"] if table == "kpi_hourly" else ["week_start"]
        exact = build(trips, exact=True).toPandas().set_index(keys).sort_index()
        got = merged_table(spark, out_dir, table).toPandas().set_index(keys).sort_index()
        assert list(got.columns) == list(exact.columns) and list(got.index) == list(exact.index)
        for c in set(exact.columns) - set(APPROXIMATE) - {"day"}:
            assert got[c].to_numpy(float) == pytest.approx(exact[c].to_numpy(float), rel=1e-9), c
        groups = trips.select(*keys, *{c for c, _ in APPROXIMATE.values()}).toPandas().groupby(keys)
        for key, rows in groups:
            for m, (c, q) in APPROXIMATE.items():
                assert within_rank_bounds(rows[c].dropna().to_numpy(), got.loc[key, m].item() if len(keys) > 1 else got.loc[key[0], m], q)
        assert spark.read.option("header", True).csv(f"{out_dir}/{table}").count() == len(exact)
    trips.unpersist()


def test_a_reissued_month_replaces_its_part_only(spark, sf001, tmp_path):
    out_dir = str(tmp_path)
    build_year(spark, sf001, out_dir)
    check_tables(spark, year_raw_trips(spark, sf001), out_dir)
    june = month_raw_trips(spark, sf001, ["2019-06"])
    for _ in range(2):  # a second time changes nothing
        refresh_month(june.where("VendorID = 1"), "2019-06", out_dir)
        check_tables(spark, year_raw_trips(spark, sf001).where("source_month <> '2019-06' or VendorID = 1"), out_dir)
    refresh_month(june.limit(0), "2019-06", out_dir)
    assert merged_table(spark, out_dir, "kpi_hourly").agg(F.sum("trips")).first()[0] == clean(year_raw_trips(spark, sf001).where("source_month <> '2019-06'")).count()


def test_drift_report_equals_plain_comparisons(spark, sf0001):
    rows = raw_trips(spark, sf0001).toPandas()
    got = month_drift_report(spark, sf0001).toPandas().set_index(["source_month", "column_name"])
    assert len(got) == 14 * 16
    months = {m: g for m, g in rows.groupby("source_month")}
    for (month, column), r in got.iterrows():
        own = months[month][column].to_numpy(float)
        values = np.sort(own[~np.isnan(own)])
        assert r.null_pct == pytest.approx(100 * (1 - len(values) / len(own)))
        assert abs(r.distinct_values - len(set(values))) <= max(0.1 * len(set(values)), 0)
        assert np.isnan(r.p50) if not len(values) else within_rank_bounds(values, r.p50, 0.5)
        before = months.get(sorted(months)[sorted(months).index(month) - 1]) if month != min(months) else None
        if before is None:
            assert np.isnan(r.distance) and not r.drifted
            continue
        old = before[column].to_numpy(float)
        old_values = np.sort(old[~np.isnan(old)])
        at = np.append(np.concatenate([values, old_values]), np.inf)
        gap = np.abs(np.searchsorted(values, at, "right") / len(own) - np.searchsorted(old_values, at, "right") / len(old)).max()
        assert r.distance == pytest.approx(gap, abs=0.01)
        assert r.drifted == (r.distance > 0.15)


def test_a_changed_unit_is_the_only_drift(spark, sf001):
    """Two samples of one month; in the second, distances are in kilometres."""
    trips = month_raw_trips(spark, sf001, ["2019-05"]).drop("source_month")
    halves = trips.withColumn("source_month", F.when(F.hour("tpep_pickup_datetime") % 2 == 0, "2019-05").otherwise("2019-06"))
    changed = halves.withColumn("trip_distance", F.col("trip_distance") * F.when(F.col("source_month") == "2019-06", 1.609).otherwise(1.0))
    profile = column_profile(changed, ["trip_distance", "fare_amount", "PULocationID"]).toPandas()
    gaps = {c: largest_gap(np.array(g["values"].iloc[0]), 1.0, np.array(g["values"].iloc[1]), 1.0) for c, g in profile.groupby("column_name")}
    assert gaps["trip_distance"] > 0.15 > max(gaps["fare_amount"], gaps["PULocationID"])
