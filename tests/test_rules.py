"""Rule edges, fills, dedup and report rounding on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fareline.operators import quality
from fareline.operators.quality import RULE_NAMES, clean, distinct_flagged, flag_trips, qa_summary
from rows import BASE, minutes_after, trip, trips_frame

START = BASE["tpep_pickup_datetime"]


def flags_of(spark, row: dict) -> dict:
    out = flag_trips(trips_frame(spark, [row])).collect()[0].asDict()
    return out


def failed(out: dict) -> set[str]:
    return {r for r in RULE_NAMES if not out[r]}


def test_base_trip_is_valid(spark):
    out = flags_of(spark, trip())
    assert failed(out) == set()
    assert out["is_valid_trip"] is True
    assert out["trip_duration"] == 15.0
    assert out["avg_speed"] == pytest.approx(12.0)


@pytest.mark.parametrize(
    "changes,expected",
    [
        ({"tpep_dropoff_datetime": START}, {"qa_dropoff_after_pickup", "qa_duration"}),
        ({"tpep_dropoff_datetime": minutes_after(START, 600), "trip_distance": 30.0}, {"qa_duration"}),
        ({"tpep_dropoff_datetime": minutes_after(START, 599.9), "trip_distance": 30.0}, set()),
        ({"tpep_pickup_datetime": dt.datetime(2019, 1, 1), "tpep_dropoff_datetime": dt.datetime(2019, 1, 1, 0, 15)}, set()),
        (
            {"tpep_pickup_datetime": dt.datetime(2019, 2, 1), "tpep_dropoff_datetime": dt.datetime(2019, 2, 1, 0, 15)},
            {"qa_timedate"},
        ),
        ({"trip_distance": 0.0}, set()),
        ({"trip_distance": 0.0, "total_amount": 0.0, "tip_amount": 0.0}, {"qa_distance", "qa_total_amount"}),
        ({"trip_distance": -1.0}, {"qa_distance", "qa_speed"}),
        ({"trip_distance": 70.0, "tpep_dropoff_datetime": minutes_after(START, 60)}, set()),
        ({"trip_distance": 70.5, "tpep_dropoff_datetime": minutes_after(START, 60)}, {"qa_speed"}),
        ({"tip_amount": 15.25}, set()),
        ({"tip_amount": 15.5}, {"qa_tip_amount"}),
        ({"passenger_count": 0.0}, set()),
        ({"passenger_count": 9.0}, set()),
        ({"passenger_count": 10.0}, {"qa_passenger_count"}),
        ({"total_amount": 0.0, "tip_amount": 0.0}, {"qa_total_amount"}),
        ({"total_amount": 1000.0}, {"qa_total_amount"}),
        ({"payment_type": 5.0}, {"qa_payment_type"}),
        ({"payment_type": 0.0}, set()),
        ({"RatecodeID": 99.0}, {"qa_ratecodeID"}),
        ({"VendorID": 4.0}, {"qa_vendorID"}),
        ({"VendorID": 7.0}, set()),
        ({"VendorID": None}, {"qa_vendorID"}),
        ({"PULocationID": 264}, {"qa_locationID"}),
        ({"DOLocationID": 265}, set()),
        ({"extra": None}, {"qa_non_neg_amount"}),
        ({"extra": float("nan")}, {"qa_non_neg_amount"}),
        ({"fare_amount": -2.5}, {"qa_non_neg_amount"}),
        ({"trip_distance": None}, {"qa_distance"}),
    ],
)
def test_rule_edges(spark, changes, expected):
    assert failed(flags_of(spark, trip(**changes))) == expected


def test_null_distance_gives_zero_speed(spark):
    out = flags_of(spark, trip(trip_distance=None))
    assert out["avg_speed"] == 0.0
    assert out["qa_speed"] is True


def test_zero_duration_gives_zero_speed(spark):
    assert flags_of(spark, trip(tpep_dropoff_datetime=START))["avg_speed"] == 0.0


def test_fills_make_null_and_default_passengers_one_row(spark):
    rows = [trip(passenger_count=None), trip(passenger_count=1.0)]
    df = trips_frame(spark, rows)
    assert clean(df).count() == 1
    report = qa_summary(distinct_flagged(df)).collect()[0]
    assert report.total_rows == 2
    assert report.total_dropped_count == 1


def test_null_fills(spark):
    out = flags_of(spark, trip(RatecodeID=None, store_and_fwd_flag=None, congestion_surcharge=None))
    assert out["RatecodeID"] == 1.0
    assert out["store_and_fwd_flag"] == "N"
    assert out["congestion_surcharge"] == 0.0
    assert out["airport_fee"] == 0.0
    assert out["is_valid_trip"] is True


def test_percent_rounds_half_to_even(spark):
    rows = [trip(tpep_pickup_datetime=dt.datetime(2019, 1, 15, 10, i // 60, i % 60),
                 tpep_dropoff_datetime=dt.datetime(2019, 1, 15, 11, i // 60, i % 60)) for i in range(799)]
    rows.append(trip(VendorID=4.0))
    report = qa_summary(distinct_flagged(trips_frame(spark, rows))).collect()[0]
    assert report.total_rows == 800
    assert report.qa_vendorID_fail_pct == 0.12
    assert report.total_dropped_pct == 0.12


def test_clean_is_idempotent(spark):
    rows = [trip(), trip(), trip(VendorID=4.0), trip(trip_distance=5.0)]
    once = clean(trips_frame(spark, rows))
    twice = clean(once.drop("trip_duration", "avg_speed"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_kept_plus_dropped_is_total(spark, sf001):
    from fareline.plans.tables import year_raw_trips

    raw = year_raw_trips(spark, sf001)
    report = qa_summary(distinct_flagged(raw))
    totals = report.agg(F.sum("total_rows"), F.sum("total_dropped_count")).collect()[0]
    assert totals[0] - totals[1] == clean(raw).count()
    assert totals[0] == raw.count()
    assert not math.isnan(totals[0])


def test_cleaning_has_no_filter_too_long_to_compile(spark):
    plan = clean(trips_frame(spark, [trip()]))._jdf.queryExecution().optimizedPlan().toString()
    assert max(len(line) for line in plan.splitlines() if "Filter" in line) < 500


def test_cleaning_groups_trips_only_once_dealt_out(spark):
    plan = clean(trips_frame(spark, [trip()]))._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan.split("Exchange")[0]
    assert "HashAggregate" not in plan.split("Exchange", 1)[1]


def test_cleaning_deals_more_trips_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 10)
    trips = trips_frame(spark, [trip(trip_distance=1.0 + i / 100) for i in range(400)])
    cleaned = clean(trips)
    assert cleaned.rdd.getNumPartitions() == 40
    assert cleaned.count() == 400
