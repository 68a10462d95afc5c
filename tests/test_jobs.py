"""Job-level properties: streaming equals batch, month reruns, sampling, previews."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareline.plans import anomalies, cleaning, forecasting, kpis
from fareline.streaming import jobs as streaming


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_clean_equals_batch(spark, sf0001):
    assert rows_of(streaming.streaming_clean_ingest(spark, sf0001)) == rows_of(cleaning.clean_monthly_trips(spark, sf0001))


def test_streaming_restart_neither_loses_nor_repeats(spark, sf0001, tmp_path):
    out = str(tmp_path / "ingest")
    first = rows_of(streaming.streaming_clean_ingest(spark, sf0001, out))
    again = rows_of(streaming.streaming_clean_ingest(spark, sf0001, out))
    assert first == again


def test_streaming_hourly_equals_batch(spark, sf0001):
    got = rows_of(streaming.streaming_hourly_series(spark, sf0001))
    want = rows_of(kpis.kpi_hourly_timeseries(spark, sf0001))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for a, b in zip(got, want):
        assert a[3:] == pytest.approx(b[3:])


def test_streaming_counts_equal_batch(spark, sf0001):
    from fareline.operators.quality import flag_trips
    from fareline.plans.tables import raw_trips

    batch = rows_of(streaming.qa_counts(flag_trips(raw_trips(spark, sf0001))))
    assert rows_of(streaming.streaming_qa_counts(spark, sf0001)) == batch
    from fareline.plans.forecasting import daily_actual_counts

    assert rows_of(streaming.streaming_daily_actuals(spark, sf0001)) == rows_of(daily_actual_counts(spark, sf0001))


def trip_folder(spark, source, to, change=None):
    """A copy of a data folder's trip tables, one of them changed."""
    for name in ("trip_records", "trip_records_legacy"):
        trips = spark.read.parquet(f"{source}/{name}.parquet")
        (change(trips) if change and name == "trip_records" else trips).write.parquet(f"{to}/{name}.parquet")
    return str(to)


def stored_tables(spark, out):
    reports = [rows_of(spark.read.option("header", True).csv(f"{out}/{name}")) for name in ("qa_summary", "clean_trip_lineage")]
    return [rows_of(cleaning.read_clean_table(spark, f"{out}/clean_trips")), *reports]


def test_month_rerun_equals_a_fresh_clean(spark, sf0001, tmp_path, monkeypatch):
    # made-up re-issue: May loses its dear trips, July has no valid trip left
    cheaper = (F.col("source_month") != "2019-05") | (F.col("total_amount") < 12)
    no_vendor = F.when(F.col("source_month") != "2019-07", F.col("VendorID"))
    new = trip_folder(spark, sf0001, tmp_path / "new", lambda t: t.where(cheaper).withColumn("VendorID", no_vendor))
    out, fresh, months = str(tmp_path / "out"), str(tmp_path / "fresh"), ["2019-05", "2019-07"]
    cleaning.clean_monthly_trips(spark, sf0001, out_dir=out)
    cleaning.clean_monthly_trips(spark, new, out_dir=fresh)
    before, expected = stored_tables(spark, out), stored_tables(spark, fresh)
    assert before != expected and not [r for r in expected[0] if "2019-07" in r]

    write = cleaning.write_report_csv

    def stop_half_way(df, path, order_by=None):
        if path.endswith("qa_summary"):
            df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path)
            raise InterruptedError
        write(df, path, order_by)

    monkeypatch.setattr(cleaning, "write_report_csv", stop_half_way)
    with pytest.raises(InterruptedError):
        cleaning.clean_month_rerun(spark, new, months, f"{out}/clean_trips")
    monkeypatch.undo()
    for _ in range(2):
        cleaning.clean_month_rerun(spark, new, months, f"{out}/clean_trips")
        assert stored_tables(spark, out) == expected


def test_month_rerun_needs_the_old_report(spark, sf0001, tmp_path):
    with pytest.raises(FileNotFoundError):
        cleaning.clean_month_rerun(spark, sf0001, ["2019-05"], str(tmp_path / "clean_trips"))


def test_streaming_drops_repeats_of_earlier_batches(spark, sf0001, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    trip_folder(spark, sf0001, data, lambda t: t.where("source_month <= '2019-08'").repartition(2))
    streaming.streaming_clean_ingest(spark, str(data), out, files_per_batch=1)
    late = spark.read.parquet(f"{sf0001}/trip_records.parquet").where("source_month >= '2019-07'")
    late.write.mode("append").parquet(f"{data}/trip_records.parquet")
    got = streaming.streaming_clean_ingest(spark, str(data), out, files_per_batch=1)
    assert rows_of(got) == rows_of(cleaning.clean_monthly_trips(spark, sf0001))


def test_later_stages_start_from_stored_trips(spark, sf0001, tmp_path):
    cleaning.clean_monthly_trips(spark, sf0001, out_dir=str(tmp_path))
    stored = {"data_dir": str(tmp_path / "no-raw-files"), "clean_path": str(tmp_path / "clean_trips")}
    for job in (kpis.kpi_daily, kpis.kpi_hourly, anomalies.seasonal_zscores, forecasting.forecast_baseline):
        for got, want in zip(rows_of(job(spark, **stored)), rows_of(job(spark, sf0001)), strict=True):
            assert got == pytest.approx(want)
    with pytest.raises(AnalysisException):
        kpis.kpi_daily(spark, sf0001, clean_path=str(tmp_path / "missing"))


def test_valid_sample_is_reproducible(spark, sf001):
    a = rows_of(cleaning.valid_trip_sample(spark, sf001, seed=7))
    b = rows_of(cleaning.valid_trip_sample(spark, sf001, seed=7))
    assert a == b
    n_valid = cleaning.validity_counts(spark, sf001).where("is_valid_trip").collect()[0]["count"]
    expected = 0.01 * n_valid
    assert abs(len(a) - expected) <= 4 * expected**0.5


def test_preview_is_earliest(spark, sf001):
    rows = cleaning.earliest_trips_preview(spark, sf001).collect()
    assert len(rows) == 5
    times = [r.tpep_pickup_datetime for r in rows]
    assert times == sorted(times)
    from fareline.plans.tables import raw_trips

    first = raw_trips(spark, sf001).where("source_month = '2019-01'").agg(F.min("tpep_pickup_datetime")).collect()[0][0]
    assert times[0] == first


def test_zone_series_sums_to_clean_trips(spark, sf001):
    from fareline.plans.forecasting import zone_daily_series
    from fareline.plans.tables import clean_trips

    series = zone_daily_series(spark, sf001)
    assert series.agg(F.sum("trips_raw")).collect()[0][0] == clean_trips(spark, sf001).count()


def test_kpi_build_writes_eight_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "kpi")
    monthly = kpis.kpi_build(spark, sf0001, out_dir=out)
    assert monthly.agg(F.sum("trip_pct")).collect()[0][0] == pytest.approx(100.0)
    assert sorted(os.listdir(out)) == sorted(
        [
            "kpi_daily",
            "kpi_hourly",
            "kpi_hourly_timeseries",
            "kpi_monthly",
            "kpi_monthly_dropoff",
            "kpi_monthly_payment_type",
            "kpi_monthly_pickup",
            "kpi_weekly",
        ]
    )


def test_kpi_build_fails_without_trips(spark, sf0001, tmp_path):
    with pytest.raises(ValueError):
        kpis.kpi_build(spark, sf0001, year=1990, out_dir=str(tmp_path / "none"))


def test_forecast_evaluation_rows(spark, sf001):
    from fareline.plans.forecasting import forecast_evaluation

    metrics = {r.model: r for r in forecast_evaluation(spark, sf001).collect()}
    assert set(metrics) == {"Baseline", "Linear_Reg", "ARIMA"}
    assert all(r.n_scored == 60 and r.RMSE >= r.MAE >= 0 for r in metrics.values())


def test_lineage_reconciles_with_clean_table(spark, odd, tmp_path):
    report = cleaning.clean_trip_lineage_report(spark, odd, report_path=str(tmp_path / "lineage")).collect()
    assert report
    for r in report:
        assert r.raw_rows == r.invalid_rows + r.repeat_rows_removed + r.clean_rows
        assert max(getattr(r, f"{rule}_fail_rows") for rule in cleaning.RULE_NAMES) <= r.invalid_rows
    written = cleaning.clean_monthly_trips(spark, odd, out_dir=str(tmp_path / "clean"))
    per_month = {r.source_month: r["count"] for r in written.groupBy("source_month").count().collect()}
    assert {r.month: r.clean_rows for r in report if r.clean_rows} == per_month
    beside = spark.read.option("header", True).csv(str(tmp_path / "clean" / "clean_trip_lineage"))
    assert sorted((r.month, int(r.clean_rows)) for r in beside.collect()) == sorted((r.month, r.clean_rows) for r in report)


def test_zone_arima_scores_match_brute_force(spark, sf001):
    import numpy as np

    from fareline.plans.forecasting import daily_actual_counts, zone_forecast_evaluation_sarimax, zone_forecast_sarimax
    from fareline.operators.evaluate import daily_actuals
    from fareline.plans.tables import holdout_months, raw_trips

    got = {r.PULocationID: r for r in zone_forecast_evaluation_sarimax(spark, sf001).collect()}
    assert got and all(r.model == "ARIMA" for r in got.values())
    fc = zone_forecast_sarimax(spark, sf001).toPandas()
    actual = daily_actuals(raw_trips(spark, sf001), holdout_months(), ["PULocationID"]).toPandas()
    assert actual["Real_Data"].sum() == daily_actual_counts(spark, sf001).toPandas()["Real_Data"].sum()
    joined = fc.merge(actual, on=["PULocationID", "Date"]).dropna(subset=["ARIMA"])
    assert set(got) == set(joined["PULocationID"])
    for zone, g in joined.groupby("PULocationID"):
        err = g["ARIMA"].to_numpy(float) - g["Real_Data"].to_numpy(float)
        y = g["Real_Data"].to_numpy(float)
        r = got[zone]
        assert r.n_scored == len(g)
        assert r.RMSE == pytest.approx(np.sqrt(np.mean(err**2)), rel=1e-9)
        assert r.MAE == pytest.approx(np.mean(np.abs(err)), rel=1e-9)
        nz = y != 0
        if nz.any():
            assert r.MAPE == pytest.approx(np.mean(np.abs(err[nz] / y[nz])) * 100, rel=1e-9)
        else:
            assert r.MAPE is None


def test_valid_sample_does_not_depend_on_file_splits(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, rows_of(cleaning.valid_trip_sample(spark, sf001, fraction=0.1, seed=7)))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] and samples[0] == samples[1]


def test_months_come_from_file_names(spark, tmp_path):
    from fareline.sources.trips import with_source_month

    for name in ("trips_2019-01.parquet", "trips_old.parquet"):
        spark.createDataFrame([(1,)], "VendorID long").toPandas().to_parquet(tmp_path / name)
    read = with_source_month(spark.read.parquet(str(tmp_path / "trips_2019-01.parquet")))
    assert [r.source_month for r in read.collect()] == ["2019-01"]
    with pytest.raises(Exception, match="no month in file name"):
        with_source_month(spark.read.parquet(str(tmp_path / "trips_old.parquet"))).collect()


def test_forecast_jobs_agree_with_their_parts(spark, sf0001):
    def by_date(df, value):
        return {r.Date: r[value] for r in df.collect()}

    table = {r.Date: r for r in forecasting.daily_demand_forecast(spark, sf0001).collect()}
    actual = by_date(forecasting.daily_actual_counts(spark, sf0001), "Real_Data")
    assert len(table) == 60
    for job, column in ((forecasting.forecast_baseline, "Baseline"), (forecasting.forecast_linear, "Linear_Reg"), (forecasting.forecast_sarimax, "ARIMA")):
        assert by_date(job(spark, sf0001), column) == pytest.approx({d: r[column] for d, r in table.items()})
    joined = {r.Date: (r.Baseline, r.Real_Data) for r in forecasting.forecast_with_actuals(spark, sf0001).collect()}
    assert joined == {d: (r.Baseline, actual[d]) for d, r in table.items() if d in actual}
    line = {(r.series, r.date): r.value for r in forecasting.forecast_timeline(spark, sf0001).collect()}
    assert {d: v for (s, d), v in line.items() if s == "Real_Data"} == actual
    assert {d: v for (s, d), v in line.items() if s == "ARIMA"} == pytest.approx({d: r.ARIMA for d, r in table.items()})
    history = {r.date: r.trips for r in forecasting.daily_trip_series_filled(spark, sf0001).collect()}
    assert {d: v for (s, d), v in line.items() if s == "Historical"} == {d: history[d] for d in sorted(history)[-30:]}


def test_streaming_takes_many_small_files_at_once(spark, sf0001, tmp_path):
    data, out = tmp_path / "data", tmp_path / "out"
    trip_folder(spark, sf0001, data, lambda t: t.repartition(20))
    streaming.streaming_clean_ingest(spark, str(data), str(out))
    assert [p.name for p in (out / "clean_trips").glob("batch=*")] == ["batch=0"]


def test_tariffs_go_to_the_trips(spark, sf0001, tmp_path):
    from fareline.plans.charges import overcharged_trips

    cleaning.clean_monthly_trips(spark, sf0001, out_dir=str(tmp_path))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trips = overcharged_trips(spark, sf0001, clean_path=str(tmp_path / "clean_trips"))
        plan = trips._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_unexplained_charges_clean_the_trips_once(spark, sf0001):
    from fareline.plans.charges import unexplained_charges

    assert not [f for f in unexplained_charges(spark, sf0001).inputFiles() if "trip_records" in f]


def test_repeated_reports_are_found_in_one_shuffle_of_the_trips(spark, sf0001):
    from fareline.plans.flows import double_reported_trips

    plan = double_reported_trips(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert plan.index("Window") < plan.index("Exchange hashpartitioning(tpep_pickup") and len(shuffles) == 1
