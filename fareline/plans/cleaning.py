"""Jobs that read raw trip files, check them and write clean trips.

Each job takes the Spark session and the folder holding the raw tables; the
remaining arguments have defaults (the 2019 analysis year, fresh output
folders under the shared ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.quality import (
    RULE_NAMES,
    clean,
    distinct_flagged,
    failure_counts,
    flag_trips,
    lineage_columns,
    lineage_counts,
    missing_counts,
    original_measures,
    pct,
    qa_percentages,
    qa_summary,
    stored_counts,
    strict_flags,
)
from fareline.plans.tables import (
    CLEAN_SCHEMA,
    DEFAULT_YEAR,
    TRIP_TABLES,
    month_raw_trips,
    raw_trips,
    read_clean_table,
    table_path,
    year_raw_trips,
    zones,
)
from fareline.sources.files import cut_lineage, is_complete, read_report_csv, run_dir, write_partitioned, write_report_csv
from fareline.sources.trips import TRIP_COLUMNS, in_months

def unified_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both monthly layouts in one typed schema, one row per raw row, tagged with the file month."""
    return raw_trips(spark, data_dir)


def flagged_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every raw trip of the year with measures, fills, the thirteen flags and validity."""
    return flag_trips(year_raw_trips(spark, data_dir, year))


def trip_quality_report(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, report_path: str | None = None
) -> DataFrame:
    """Per file month: rows, failure percent per rule, dropped rows and their percent.

    Also writes the report as one CSV with a header to ``report_path``
    (default: a fresh run folder), replacing what was there.
    """
    report = cut_lineage(qa_summary(distinct_flagged(year_raw_trips(spark, data_dir, year))), "qa-summary")
    path = report_path or f"{run_dir(spark, 'qa-summary')}/qa_summary"
    write_report_csv(report, path, order_by=["month"])
    return report


def clean_trip_lineage_report(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, report_path: str | None = None
) -> DataFrame:
    """Per file month: raw rows, rows failing each rule, invalid rows, repeats removed, clean rows.

    The counts reconcile exactly (raw = invalid + repeats removed + clean),
    and ``clean_rows`` equals the month's row count in the table
    ``clean_monthly_trips`` writes.  It comes from the same single grouping
    of raw rows as the clean table, so it costs one shuffle.  Also writes
    the table as one CSV with a header to ``report_path`` (default: a fresh
    run folder).
    """
    report = cut_lineage(lineage_counts(distinct_flagged(year_raw_trips(spark, data_dir, year))), "lineage")
    path = report_path or f"{run_dir(spark, 'lineage')}/clean_trip_lineage"
    write_report_csv(report, path, order_by=["month"])
    return report


def qa_summary_by_vendor(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """As the quality report, per file month and meter vendor (NULL vendor is its own group).

    Distinct rows are found within each (month, vendor) group; since the
    vendor is part of the row, the row-level grouping is shared.
    """
    flagged = distinct_flagged(year_raw_trips(spark, data_dir, year))
    return qa_summary(flagged, by=["source_month", "VendorID"])


def clean_monthly_trips(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean the year's monthly files and write clean trips by month plus the QA summary.

    Writes ``<out_dir>/clean_trips`` (Parquet partitioned by
    ``source_month``; a month without clean rows writes nothing),
    ``<out_dir>/qa_summary`` and ``<out_dir>/clean_trip_lineage`` (one CSV
    each, from the same grouped rows).  Returns the written clean table, so
    later stages start from storage rather than from this job's lineage.
    """
    out_dir = out_dir or run_dir(spark, "clean")
    raw = year_raw_trips(spark, data_dir, year)
    write_partitioned(clean(raw), f"{out_dir}/clean_trips")
    table = read_clean_table(spark, f"{out_dir}/clean_trips")
    counts = cut_lineage(stored_counts(flag_trips(raw), table), "month-counts")
    write_report_csv(qa_percentages(counts), f"{out_dir}/qa_summary", order_by=["month"])
    write_report_csv(lineage_columns(counts), f"{out_dir}/clean_trip_lineage", order_by=["month"])
    return table


QA_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("total_rows", T.LongType())]
    + [T.StructField(f"{r}_fail_pct", T.DoubleType()) for r in RULE_NAMES]
    + [T.StructField("total_dropped_count", T.LongType()), T.StructField("total_dropped_pct", T.DoubleType())]
)

LINEAGE_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("raw_rows", T.LongType())]
    + [T.StructField(f"{r}_fail_rows", T.LongType()) for r in RULE_NAMES]
    + [T.StructField(c, T.LongType()) for c in ("invalid_rows", "repeat_rows_removed", "clean_rows")]
)

_MONTH_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}$")


def _year_months(year: int) -> list[str]:
    return [f"{int(year):04d}-{m:02d}" for m in range(1, 13)]


def stored_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The report at ``path``, or its ``_next`` copy if a rerun stopped while replacing the report.

    A report that is nowhere complete is an error: taking it for an empty
    one would lose its other months.
    """
    for place in (path, f"{path}_next"):
        if is_complete(spark, place):
            return read_report_csv(spark, place, schema)
    raise FileNotFoundError(f"no complete report at {path}; clean the whole year again")


def replace_report_months(old: DataFrame, fresh: DataFrame, months: list[str], path: str) -> None:
    """Put the ``months`` of ``fresh`` in the place of those in ``old`` and write the report to ``path``.

    The new report is complete in ``<path>_next`` before the old one goes, so
    a stop at any point leaves one that ``stored_report`` finds.
    """
    merged = cut_lineage(old.where(~F.col("month").isin(months)).unionByName(fresh), "report")
    for place in (f"{path}_next", path):
        write_report_csv(merged, place, order_by=["month"])


def clean_month_rerun(
    spark: SparkSession,
    data_dir: str,
    months: list[str] | None = None,
    clean_dir: str | None = None,
    report_path: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Re-clean the listed months and replace only them in the clean table and its reports.

    ``clean_dir`` is a table written by ``clean_monthly_trips``; the lineage
    ledger stands beside it, and so does the QA report unless ``report_path``
    says otherwise.  Without ``clean_dir``, the whole year is cleaned first
    into a fresh run folder.  ``months`` defaults to every month of ``year``.

    One dynamic partition overwrite replaces the listed months; a month left
    without clean rows is emptied on its own.  Other months are never
    touched, so a second run with the same list changes nothing, and a run
    stopped at any point can be started again.  Returns the whole clean table
    afterwards.
    """
    months = sorted(set(months or _year_months(year)))
    for m in months:
        if not _MONTH_TEXT.match(m):
            raise ValueError(f"month must look like yyyy-MM, got {m!r}")
    if clean_dir is None:
        out_dir = run_dir(spark, "clean")
        clean_monthly_trips(spark, data_dir, year, out_dir)
        clean_dir = f"{out_dir}/clean_trips"
    beside = clean_dir.rstrip("/").rsplit("/", 1)[0]
    report_path, lineage_path = report_path or f"{beside}/qa_summary", f"{beside}/clean_trip_lineage"
    old_report = stored_report(spark, report_path, QA_SCHEMA)
    old_lineage = stored_report(spark, lineage_path, LINEAGE_SCHEMA)

    raw = month_raw_trips(spark, data_dir, months)
    fresh = cut_lineage(clean(raw), "fresh-months")
    counts = cut_lineage(stored_counts(flag_trips(raw), fresh), "month-counts")
    write_partitioned(fresh, clean_dir, only_present=True)
    filled = {r["source_month"] for r in counts.where("clean_rows > 0").select("source_month").collect()}  # months
    empty_months(spark, clean_dir, [m for m in months if m not in filled])
    replace_report_months(old_report, qa_percentages(counts), months, report_path)
    replace_report_months(old_lineage, lineage_columns(counts), months, lineage_path)
    return read_clean_table(spark, clean_dir)


def empty_months(spark: SparkSession, clean_dir: str, months: list[str]) -> None:
    """Leave no rows of ``months`` in the clean table."""
    if not months:
        return
    table = f"fareline_clean_{uuid.uuid4().hex[:12]}"
    fields = [f for f in CLEAN_SCHEMA.fields if f.name != "source_month"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
    spark.sql(f"CREATE TABLE {table} ({ddl}, source_month string) USING parquet PARTITIONED BY (source_month) LOCATION '{clean_dir}'")
    try:
        for m in months:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (source_month = '{m}') SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def strict_month_audit(spark: SparkSession, data_dir: str, month: str = "2019-01") -> DataFrame:
    """One raw month under the strict profile: failures per rule and overall.

    Rows keep their original types and repeats; each layout is checked in
    its own types and the per-layout counts are added.
    """
    counts = None
    for t in TRIP_TABLES:
        raw = spark.read.parquet(table_path(data_dir, t)).where(in_months([month]))
        part = failure_counts(strict_flags(raw), by=[])
        counts = part if counts is None else counts.unionByName(part)
    summed = counts.agg(
        *[F.sum(c).alias(c) for c in ["total_rows", *[f"{r}_fail_count" for r in RULE_NAMES], "invalid_count"]]
    )
    month_no = F.lit(int(month.split("-")[1]))
    total = F.col("total_rows")
    out = [month_no.alias("month")]
    for r in RULE_NAMES:
        c = F.col(f"{r}_fail_count").cast("bigint")
        out += [c.alias(f"{r}_fail_count"), pct(c, total).alias(f"{r}_fail_percentage")]
    inv = F.col("invalid_count").cast("bigint")
    out += [inv.alias("total_invalid_count"), pct(inv, total).alias("total_invalid_percentage")]
    return summed.where(total > 0).select(*out)


def _strict_rows(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    """Strict flags of one month's raw rows, both layouts, in a common shape."""
    parts = []
    for t in TRIP_TABLES:
        place = F.xxhash64(F.lit(t), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
        raw = spark.read.parquet(table_path(data_dir, t)).select("*", place.alias("place")).where(in_months([month]))
        flagged = strict_flags(raw)
        parts.append(
            flagged.select(
                "tpep_pickup_datetime",
                F.col("total_amount").cast("double").alias("total_amount"),
                "is_valid_trip",
                "place",
            )
        )
    return parts[0].unionByName(parts[1])


def validity_counts(spark: SparkSession, data_dir: str, month: str = "2019-01") -> DataFrame:
    """Rows of one month per strict validity value, largest count first."""
    return (
        _strict_rows(spark, data_dir, month)
        .groupBy("is_valid_trip")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("is_valid_trip"))
    )


def valid_trip_sample(
    spark: SparkSession, data_dir: str, month: str = "2019-01", fraction: float = 0.01, seed: int = 2019
) -> DataFrame:
    """A reproducible Bernoulli sample of one month's strictly valid trips.

    Each valid row is kept independently with probability ``fraction``, by a
    seeded hash of where the row is stored, so the same seed and files give
    the same rows however the files are split among tasks.
    """
    valid = _strict_rows(spark, data_dir, month).where(F.col("is_valid_trip"))
    draw = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return valid.where(draw < fraction).select("tpep_pickup_datetime", "total_amount")


def null_profile(spark: SparkSession, data_dir: str, month: str = "2019-01") -> DataFrame:
    """Missing values per column of one raw month, before and after the default fills.

    The month is profiled in the layout it arrived in; a layout holding no
    rows of the month contributes nothing.
    """
    fills = {"passenger_count", "RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "airport_fee", "avg_speed"}
    parts = []
    for t in TRIP_TABLES:
        raw = spark.read.parquet(table_path(data_dir, t)).where(in_months([month]))
        measured = original_measures(raw)
        cols = [c for c in raw.columns if c != "source_month"] + ["trip_duration", "avg_speed"]
        counts = missing_counts(measured, cols)
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = counts.selectExpr("__rows", f"stack({len(cols)}, {stack}) as (column_name, nulls_before)")
        filled = F.when(F.col("column_name").isin(sorted(fills)), F.lit(0)).otherwise(F.col("nulls_before"))
        parts.append(
            long.where(F.col("__rows") > 0).select(
                "column_name",
                F.col("nulls_before").cast("bigint").alias("nulls_before"),
                filled.cast("bigint").alias("nulls_after"),
            )
        )
    return parts[0].unionByName(parts[1])


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw monthly file (columns in stored order, without source_month)."""
    parts = []
    for t in TRIP_TABLES:
        df = spark.read.parquet(table_path(data_dir, t))
        cols = [c for c in df.columns if c != "source_month"]
        parts.append(
            df.groupBy("source_month")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                "source_month",
                "rows",
                F.lit(len(cols)).cast("int").alias("n_columns"),
                F.array(*[F.lit(c) for c in cols]).alias("column_names"),
            )
        )
    return parts[0].unionByName(parts[1])


def earliest_trips_preview(spark: SparkSession, data_dir: str, month: str = "2019-01", n: int = 5) -> DataFrame:
    """The ``n`` raw trips of one file month with the earliest pickups, in pickup order."""
    return month_raw_trips(spark, data_dir, [month]).orderBy("tpep_pickup_datetime").limit(n)


def zone_lookup_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per zone ID: the entry stored last wins, names kept as stored."""
    return zones(spark, data_dir)


__all__ = [
    "CLEAN_SCHEMA",
    "TRIP_COLUMNS",
    "clean_month_rerun",
    "clean_monthly_trips",
    "earliest_trips_preview",
    "flagged_trips",
    "null_profile",
    "qa_summary_by_vendor",
    "read_clean_table",
    "strict_month_audit",
    "table_overview",
    "trip_quality_report",
    "unified_raw_trips",
    "valid_trip_sample",
    "validity_counts",
    "zone_lookup_current",
]
