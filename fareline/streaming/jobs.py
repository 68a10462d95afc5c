"""Structured Streaming versions of the cleaning, QA-count, hourly-series and actuals jobs.

Trip files are read as file streams, in micro-batches of up to ``BATCH_BYTES``
however many files that is, so the jobs keep up as monthly files land.  Every query keeps its progress and state in
a checkpoint folder under the shared output folder: restarting a stopped
query neither loses nor repeats rows.  Aggregates keep no watermark, since a
late row must still update its group; their groups are bounded (months,
hours of a year, days), so their state stays small.  The cleaning stream keeps
no state of its own: a valid trip belongs to one file month, so each batch is
compared with what earlier batches stored for the same months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from fareline.functions.columns import calendar_keys
from fareline.operators.evaluate import daily_actuals
from fareline.operators.kpi import hourly_series
from fareline.operators.quality import RULE_NAMES, clean, flag_trips
from fareline.plans.tables import CLEAN_SCHEMA, DEFAULT_YEAR, TRIP_TABLES, holdout_months, read_clean_table, table_path
from fareline.sources.files import cut_lineage, run_dir, write_partitioned
from fareline.sources.trips import in_months, in_year, to_trip_schema

# Columns of the streamed clean table: each batch has a folder of its own.
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("batch", T.LongType())])

#: Most that a micro-batch takes in.  Each batch costs a job and a look at the stored months, so many small files go together.
BATCH_BYTES = 16 << 30


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def batch_limit(files_per_batch: int | None = None) -> dict[str, int]:
    """Reader options that bound a micro-batch: by files where a number is given, else by bytes."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def parquet_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) as a file stream, schema from storage.

    A single file is streamed as its folder filtered to that file name, since
    a file stream watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).options(**batch_limit(files_per_batch))
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def trip_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Both trip layouts as one typed stream."""
    parts = [to_trip_schema(parquet_stream(spark, table_path(data_dir, t), files_per_batch)) for t in TRIP_TABLES]
    return parts[0].unionByName(parts[1])


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def store_new_trips(table: str):
    """Write each batch's clean trips that no earlier batch has stored, in a folder of its own under ``table``.

    A batch that is repeated after a stop replaces its own folder, so it
    neither loses nor repeats rows.  Only the stored months that the batch
    holds are read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        trips = clean(batch)
        if batch_id:
            trips = cut_lineage(trips, "stream-batch")
            months = [r["source_month"] for r in trips.select("source_month").distinct().collect()]
            stored = spark.read.schema(STORED_SCHEMA).parquet(table).where((F.col("batch") < batch_id) & in_months(months))
            trips = trips.subtract(stored.select(*trips.columns))
        write_partitioned(trips, f"{table}/batch={batch_id}")

    return write


def streaming_clean_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = DEFAULT_YEAR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean trip files continuously into a table partitioned by batch and file month.

    Writes ``<out_dir>/clean_trips`` and returns that table once all
    available files are in.  No row is dropped as late, and a trip repeated
    in a later batch is stored once.
    """
    out_dir = out_dir or run_dir(spark, "stream-clean")
    trips = trip_stream(spark, data_dir, files_per_batch)
    trips = trips.where(in_year(year)) if year is not None else trips
    _run(trips.writeStream.foreachBatch(store_new_trips(f"{out_dir}/clean_trips")), f"{out_dir}/_checkpoints/clean")
    return read_clean_table(spark, f"{out_dir}/clean_trips")


def streaming_hourly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int | None = DEFAULT_YEAR
) -> DataFrame:
    """The hourly trip series maintained from the clean-trip stream.

    Runs the cleaning stream, then reads its output table as a stream and
    keeps per-hour aggregates in state (complete output, rewritten per batch).
    """
    out_dir = out_dir or run_dir(spark, "stream-hourly")
    streaming_clean_ingest(spark, data_dir, out_dir, year)
    clean = spark.readStream.schema(STORED_SCHEMA).options(**batch_limit()).parquet(f"{out_dir}/clean_trips")
    series = hourly_series(calendar_keys(clean))
    writer = series.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{out_dir}/hourly_series"))
    _run(writer, f"{out_dir}/_checkpoints/hourly")
    return spark.read.parquet(f"{out_dir}/hourly_series").select(
        "date", "hour", "trips", "speed_mean", "total_money", "distance_sum"
    )


def qa_counts(flagged: DataFrame) -> DataFrame:
    """Rows, failures per rule and invalid rows per file month (repeats counted each time)."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(~F.col(r)).alias(f"{r}_fail_count") for r in RULE_NAMES]
    aggs.append(F.count_if(~F.col("is_valid_trip")).alias("invalid_count"))
    return flagged.groupBy(F.col("source_month").alias("month")).agg(*aggs)


def streaming_qa_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running row and rule-failure counts per file month as trip files stream in."""
    out_dir = out_dir or run_dir(spark, "stream-qa")
    counts = qa_counts(flag_trips(trip_stream(spark, data_dir)))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{out_dir}/qa_counts"))
    _run(writer, f"{out_dir}/_checkpoints/qa")
    cols = ["month", "total_rows"] + [f"{r}_fail_count" for r in RULE_NAMES] + ["invalid_count"]
    return spark.read.parquet(f"{out_dir}/qa_counts").select(*cols)


def streaming_daily_actuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, months: list[str] | None = None
) -> DataFrame:
    """Running raw-trip counts per pickup day of the holdout files as records stream in."""
    out_dir = out_dir or run_dir(spark, "stream-actuals")
    counts = daily_actuals(trip_stream(spark, data_dir), months or holdout_months())
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{out_dir}/daily_actuals"))
    _run(writer, f"{out_dir}/_checkpoints/actuals")
    return spark.read.parquet(f"{out_dir}/daily_actuals").select("Date", "Real_Data")
