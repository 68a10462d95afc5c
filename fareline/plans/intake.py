"""Take in monthly trip files whose month stands only in the file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.quality import clean
from fareline.plans.tables import read_clean_table
from fareline.sources.files import run_dir, write_partitioned
from fareline.sources.trips import FILE_MONTH, RAW_DATA_COLUMNS, TRIP_COLUMNS, read_monthly_files, stored_schemas


def file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def monthly_file_intake(spark: SparkSession, paths: list[str], out_dir: str | None = None) -> DataFrame:
    """Clean the trip files in ``paths`` and report per file what was loaded or refused.

    Each path is a Parquet file or a folder of its parts, in any mix of layouts.
    A file without a month in its name is refused: its rows are counted, but
    none is loaded.  Clean trips go to ``<out_dir>/clean_trips``, by month.
    ``clean_rows`` counts a month's clean trips, which files of the same
    month share.
    """
    out_dir = out_dir or run_dir(spark, "intake")
    trips = read_monthly_files(spark, stored_schemas(spark, paths))
    dated = F.col("source_month").isNotNull()
    outside = F.count_if(F.date_format("tpep_pickup_datetime", "yyyy-MM") != F.col("source_month"))
    counts = trips.groupBy("file_name", "source_month").agg(F.count(F.lit(1)).alias("rows"), outside.alias("outside_month"))
    files = spark.createDataFrame([(file_name(p),) for p in paths], "file_name string")  # also those without a row
    month = F.nullif(F.regexp_extract("file_name", FILE_MONTH, 1), F.lit(""))
    report = files.withColumn("source_month", month).join(counts.drop("source_month"), "file_name", "left")
    table = f"{out_dir}/clean_trips"
    write_partitioned(clean(trips.where(dated).select(*TRIP_COLUMNS)), table)
    kept = read_clean_table(spark, table).groupBy("source_month").agg(F.count(F.lit(1)).alias("clean_rows"))
    of_loaded = lambda c: F.when(dated, F.coalesce(c, F.lit(0))).alias(c)
    return report.join(kept, "source_month", "left").select(
        "file_name", "source_month", F.coalesce("rows", F.lit(0)).alias("rows"), of_loaded("outside_month"), of_loaded("clean_rows")
    )


def mixed_schema_archive(spark: SparkSession, paths: list[str], out_dir: str | None = None) -> DataFrame:
    """Consolidate monthly files of any layouts into one typed table; report how each file stored each column.

    The raw rows go to ``<out_dir>/raw_trips``, by month.  The report has one
    row per file and column, with the column's name and type in the file (NULL
    where it lacks the column) and the number of values that were loaded.  A
    file without a month in its name is an error.
    """
    out_dir = out_dir or run_dir(spark, "archive")
    schemas = stored_schemas(spark, paths)
    trips = read_monthly_files(spark, schemas)
    no_month = F.raise_error(F.concat(F.lit("no month in file name "), F.col("file_name")))
    write_partitioned(trips.withColumn("source_month", F.coalesce("source_month", no_month)).select(*TRIP_COLUMNS), f"{out_dir}/raw_trips")
    stored = []
    for path, schema in schemas.items():
        fields = {f.name.lower(): f for f in schema.fields}
        for column in RAW_DATA_COLUMNS:
            field = fields.get(column.lower())
            stored.append((file_name(path), column, field and field.name, field and field.dataType.simpleString()))
    loaded = trips.groupBy("file_name").agg(*(F.count(c).alias(c) for c in RAW_DATA_COLUMNS))
    loaded = loaded.unpivot("file_name", RAW_DATA_COLUMNS, "column_name", "loaded_values")
    report = spark.createDataFrame(stored, "file_name string, column_name string, stored_name string, stored_type string")
    return report.join(loaded, ["file_name", "column_name"], "left").withColumn("loaded_values", F.coalesce("loaded_values", F.lit(0)))
