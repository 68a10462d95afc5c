"""Shared fixtures: one local Spark session, the test table folders, a DuckDB comparer."""

from __future__ import annotations

import math
import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("fareline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_query(data_dir: str, sql: str):
    """Run DuckDB ``sql`` with one view per Parquet table of ``data_dir``; a pandas frame."""
    import duckdb

    con = duckdb.connect()
    for name in ("trip_records", "trip_records_legacy", "zone_lookup"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _is_missing(v) -> bool:
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def frames_match(spark_df, duck_pdf, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Assert that a Spark result and a DuckDB result hold the same rows (any order)."""
    import datetime

    import pandas as pd

    left = spark_df.toPandas()
    right = duck_pdf
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))

    def key(row):
        out = []
        for v in row:
            if _is_missing(v):
                out.append((0, ""))
            elif isinstance(v, float):
                out.append((1, round(v, 4)))
            elif isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
                out.append((2, str(list(v))))
            else:
                out.append((1, v))
        return out

    def rows(df):
        recs = []
        for r in df.itertuples(index=False):
            vals = []
            for v in r:
                if isinstance(v, pd.Timestamp):
                    v = v.to_pydatetime()
                if v is pd.NaT:
                    v = None
                if hasattr(v, "item") and not getattr(v, "ndim", 0):
                    try:
                        v = v.item()
                    except (ValueError, AttributeError):
                        pass
                vals.append(v)
            recs.append(vals)
        return sorted(recs, key=lambda r: [(a, str(b)) for a, b in key(r)])

    lrows, rrows = rows(left), rows(right)
    for lr, rr in zip(lrows, rrows):
        for col, a, b in zip(left.columns, lr, rr):
            if isinstance(a, datetime.datetime) and isinstance(b, datetime.date) and not isinstance(b, datetime.datetime):
                a = a.date()
            if isinstance(b, datetime.datetime) and isinstance(a, datetime.date) and not isinstance(a, datetime.datetime):
                b = b.date()
            a_missing = _is_missing(a)
            b_missing = _is_missing(b)
            if a_missing or b_missing:
                assert a_missing and b_missing, (col, a, b, lr, rr)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (col, a, b, lr, rr)
            elif hasattr(a, "tolist") or isinstance(a, (list, tuple)):
                assert list(a) == list(b), (col, a, b)
            else:
                assert a == b, (col, a, b, lr, rr)
