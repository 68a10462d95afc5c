"""Hand-built trip rows for tests: one valid trip, changed one field at a time."""

from __future__ import annotations

import datetime as dt

from fareline.sources.trips import TRIP_SCHEMA

BASE = {
    "VendorID": 1.0,
    "tpep_pickup_datetime": dt.datetime(2019, 1, 15, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2019, 1, 15, 10, 15, 0),
    "passenger_count": 1.0,
    "trip_distance": 3.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 100,
    "DOLocationID": 200,
    "payment_type": 1.0,
    "fare_amount": 12.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.25,
    "total_amount": 15.25,
    "congestion_surcharge": 2.5,
    "airport_fee": None,
    "source_month": "2019-01",
}


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def minutes_after(start: dt.datetime, minutes: float) -> dt.datetime:
    return start + dt.timedelta(minutes=minutes)


def trips_frame(spark, rows: list[dict]):
    names = [f.name for f in TRIP_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TRIP_SCHEMA)
