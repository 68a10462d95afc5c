"""Monthly files without a month column, and the year in stages."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareline.operators.quality import clean
from fareline.plans import cleaning, forecasting, kpis
from fareline.plans.intake import mixed_schema_archive, monthly_file_intake
from fareline.plans.staged import staged_year_run
from fareline.plans.tables import raw_trips
from fareline.sources.trips import TRIP_COLUMNS, read_monthly_files, stored_schemas


@pytest.fixture(scope="module")
def mixed_files(spark, sf0001, tmp_path_factory):
    """Four months: both layouts, ids as doubles in one of each, and a column name in another case."""
    folder = tmp_path_factory.mktemp("archive")
    legacy, newer = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("trip_records_legacy", "trip_records"))
    paths = []
    for trips, month in ((legacy, "2019-01"), (legacy, "2019-02"), (newer, "2019-05"), (newer, "2020-02")):
        rows = trips.where(F.col("source_month") == month).drop("source_month")
        if month.endswith("02"):
            rows = rows.withColumns({c: F.col(c).cast("double") for c in ("VendorID", "PULocationID")})
        if month == "2020-02":
            rows = rows.withColumnRenamed("airport_fee", "Airport_fee")
        paths.append(str(folder / f"trips + all_{month}.parquet"))
        rows.write.parquet(paths[-1])
    copy = str(folder / "more_2019-05.parquet")
    newer.where("source_month = '2019-05'").drop("source_month").write.parquet(copy)
    return [*paths, copy]


def test_files_of_all_layouts_are_read_as_if_alone(spark, sf0001, mixed_files):
    trips = read_monthly_files(spark, stored_schemas(spark, mixed_files))
    raw = raw_trips(spark, sf0001)
    assert trips.select("file_name").distinct().count() == 5
    for path in mixed_files:
        name = path.rsplit("/", 1)[-1]
        own = trips.where(F.col("file_name") == name).drop("file_name")
        expected = raw.where(F.col("source_month") == name[-15:-8])
        assert own.count() == expected.count() and own.exceptAll(expected).isEmpty()


def test_files_of_one_layout_share_a_scan(spark, mixed_files):
    plan = read_monthly_files(spark, stored_schemas(spark, mixed_files))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4


def test_months_are_not_worked_out_for_each_row(spark, mixed_files):
    dated = read_monthly_files(spark, stored_schemas(spark, mixed_files)).where("source_month is not null")
    plan = clean(dated.select(*TRIP_COLUMNS))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan and "source_month" in plan


def test_archive_reports_how_columns_were_stored(spark, mixed_files, tmp_path):
    report = {(r.file_name, r.column_name): r for r in mixed_schema_archive(spark, mixed_files, str(tmp_path)).collect()}
    table = spark.read.parquet(f"{tmp_path}/raw_trips")
    assert len(report) == 5 * 19
    fee = report["trips + all_2020-02.parquet", "airport_fee"]
    assert (fee.stored_name, fee.stored_type) == ("Airport_fee", "double")
    assert fee.loaded_values == table.where("source_month = '2020-02' and airport_fee is not null").count() > 0
    lacking = report["trips + all_2019-01.parquet", "airport_fee"]
    assert (lacking.stored_name, lacking.stored_type, lacking.loaded_values) == (None, None, 0)
    assert [report[f"trips + all_2019-0{m}.parquet", "VendorID"].stored_type for m in (1, 2)] == ["bigint", "double"]


def test_month_of_a_file_name(spark, sf0001, tmp_path):
    names = ["trips_2019-01.parquet", "a_b_2020-12.parquet", "trips_2019-13.parquet", "trips_latest.parquet", "2019-01.parquet"]
    rows = spark.read.parquet(f"{sf0001}/trip_records.parquet").drop("source_month").limit(1)
    for name in names:
        rows.write.parquet(str(tmp_path / name))
    trips = read_monthly_files(spark, stored_schemas(spark, [str(tmp_path / n) for n in names]))
    assert dict(trips.select("file_name", "source_month").collect()) == dict(zip(names, ["2019-01", "2020-12", None, None, None]))


def test_refused_files_are_reported_and_not_loaded(spark, sf0001, tmp_path):
    legacy = spark.read.parquet(f"{sf0001}/trip_records_legacy.parquet").where("source_month = '2019-01'").drop("source_month")
    newer = spark.read.parquet(f"{sf0001}/trip_records.parquet").where("source_month = '2019-05'").drop("source_month")
    paths = [str(tmp_path / f"trips_{name}.parquet") for name in ("2019-01", "2019-05", "latest")]
    for frame, path in zip((legacy, newer, legacy), paths):
        frame.write.parquet(path)
    got = {r.file_name: (r.source_month, r.rows, r.clean_rows) for r in monthly_file_intake(spark, paths, str(tmp_path / "out")).collect()}
    clean = cleaning.clean_monthly_trips(spark, sf0001)
    kept = {m: clean.where(clean.source_month == m).count() for m in ("2019-01", "2019-05")}
    assert got == {
        "trips_2019-01.parquet": ("2019-01", legacy.count(), kept["2019-01"]),
        "trips_2019-05.parquet": ("2019-05", newer.count(), kept["2019-05"]),
        "trips_latest.parquet": (None, legacy.count(), None),
    }


def test_year_in_stages_equals_the_single_jobs(spark, sf001, tmp_path):
    out = str(tmp_path / "year")
    got = {r.table_name: (r.rows, r.trips) for r in staged_year_run(spark, sf001, out).collect()}
    n = cleaning.clean_monthly_trips(spark, sf001).count()
    assert got["clean_monthly_trips"] == (n, n)
    assert {trips for name, (_, trips) in got.items() if name.startswith("kpi_")} == {n}
    assert got["kpi_daily"][0] == kpis.kpi_daily(spark, sf001).count()
    scores = spark.read.option("header", True).csv(f"{out}/scores/model_performance_metrics").collect()
    single = {r.model: r for r in forecasting.forecast_evaluation(spark, sf001).collect()}
    assert len(scores) == 3 and all(float(r.RMSE) == pytest.approx(single[r.model].RMSE) for r in scores)
    assert {r.table_name: (r.rows, r.trips) for r in staged_year_run(spark, sf001, out, stages=["anomalies", "scores"]).collect()} == got


def test_a_stage_without_its_input_fails(spark, sf0001, tmp_path):
    with pytest.raises(AnalysisException):
        staged_year_run(spark, sf0001, str(tmp_path), stages=["anomalies"])
