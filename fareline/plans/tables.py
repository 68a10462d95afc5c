"""Where the jobs find their input tables, and the clean trips they share.

A data folder holds one Parquet table (file or folder) per name:
``trip_records`` (newer layout), ``trip_records_legacy`` (older layout) and
``zone_lookup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareline.functions.columns import calendar_keys
from fareline.operators.quality import CLEAN_COLUMNS, clean
from fareline.sources.trips import TRIP_COLUMNS, TRIP_SCHEMA, in_months, in_year, read_trip_files
from fareline.sources.zones import current_zones, read_zone_lookup

# Trip tables, one per file layout.
TRIP_TABLES = ("trip_records", "trip_records_legacy")
ZONE_TABLE = "zone_lookup"

# The analysis year and the holdout months that score forecasts.
DEFAULT_YEAR = 2019
HOLDOUT_YEAR = 2020
HOLDOUT_MONTHS = (1, 2)

CLEAN_SCHEMA = T.StructType(
    list(TRIP_SCHEMA.fields)
    + [T.StructField("trip_duration", T.DoubleType()), T.StructField("avg_speed", T.DoubleType())]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trip layouts as one typed frame, one row per raw row."""
    return read_trip_files(spark, [table_path(data_dir, t) for t in TRIP_TABLES])


def year_raw_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed raw rows whose file month lies in ``year``."""
    return raw_trips(spark, data_dir).where(in_year(year))


def month_raw_trips(spark: SparkSession, data_dir: str, months: list[str]) -> DataFrame:
    """Typed raw rows of the listed file months (``yyyy-MM``)."""
    return raw_trips(spark, data_dir).where(in_months(months))


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored clean table, columns in their usual order; a missing folder is an error."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def clean_trips(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None, deal_by: list[str] = TRIP_COLUMNS
) -> DataFrame:
    """Clean trips of ``year``: valid rows, each distinct row once.

    They are read from the stored clean table at ``clean_path`` where one is
    given, else cleaned from the raw files in ``data_dir`` and dealt out by
    the columns ``deal_by``.
    """
    if clean_path:
        return read_clean_table(spark, clean_path).where(in_year(year))
    return clean(year_raw_trips(spark, data_dir, year), deal_by)


def clean_trips_keyed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, clean_path: str | None = None) -> DataFrame:
    """Clean trips of ``year`` with calendar keys (date, month, week_start, dow, hour)."""
    return calendar_keys(clean_trips(spark, data_dir, year, clean_path))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with one current row per ID."""
    return current_zones(read_zone_lookup(spark, table_path(data_dir, ZONE_TABLE)))


def holdout_months(year: int = HOLDOUT_YEAR, months: tuple[int, ...] = HOLDOUT_MONTHS) -> list[str]:
    return [f"{int(year):04d}-{int(m):02d}" for m in months]
