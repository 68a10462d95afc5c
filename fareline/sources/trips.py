"""Reading raw monthly trip files into one typed schema.

Trip files arrive in two layouts (an older one with text timestamps and
integer codes, a newer one with timestamps and an airport fee).  Mixed
integer and floating columns cannot be read together with ``mergeSchema`` or
one explicit schema, so each layout is read on its own, cast to the unified
schema and the parts are combined with ``unionByName``.  Every cast is a
projection, so Catalyst still pushes ``source_month`` filters and column
pruning down to each Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.columns import null_if_nan

# Text layout of timestamps in the older trip files.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Codes and money columns held as single-precision floats after typing.
FLOAT_COLUMNS = (
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# The unified trip schema, in output order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.FloatType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.FloatType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.FloatType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.FloatType()),
        T.StructField("fare_amount", T.FloatType()),
        T.StructField("extra", T.FloatType()),
        T.StructField("mta_tax", T.FloatType()),
        T.StructField("tip_amount", T.FloatType()),
        T.StructField("tolls_amount", T.FloatType()),
        T.StructField("improvement_surcharge", T.FloatType()),
        T.StructField("total_amount", T.FloatType()),
        T.StructField("congestion_surcharge", T.FloatType()),
        T.StructField("airport_fee", T.FloatType()),
        T.StructField("source_month", T.StringType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
RAW_DATA_COLUMNS = [c for c in TRIP_COLUMNS if c != "source_month"]


def parse_timestamp(c: Column, dtype: T.DataType, fmt: str = TIME_FORMAT) -> Column:
    """Timestamp without zone from text (``fmt``) or from any timestamp type."""
    if isinstance(dtype, T.StringType):
        return F.to_timestamp_ntz(c, F.lit(fmt))
    return c.cast(T.TimestampNTZType())


def with_source_month(df: DataFrame) -> DataFrame:
    """Tag rows with the file month taken from the file name (``..._YYYY-MM.parquet``).

    Tables that already carry ``source_month`` are returned unchanged.  A file
    name without a month is an error, since its rows would belong nowhere.
    """
    if "source_month" in df.columns:
        return df
    name = F.col("_metadata.file_name")
    month = F.regexp_extract(name, r"_([0-9]{4}-[0-9]{2})\.parquet$", 1)
    return df.withColumn("source_month", F.when(month != "", month).otherwise(F.raise_error(F.concat(F.lit("no month in file name "), name))))


def to_trip_schema(df: DataFrame, time_format: str = TIME_FORMAT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cast one raw layout to the unified typed trip schema.

    Float columns become single precision with NaN turned into NULL; a column
    the layout lacks (``airport_fee`` in older files) becomes NULL; text
    timestamps are parsed with ``time_format`` (bad text raises under ANSI).
    Column names match whatever their case; those in ``carry`` are kept as they are.
    """
    df = with_source_month(df)
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    dtypes = {name: stored[name.lower()] for name in TRIP_COLUMNS if name.lower() in stored}
    cols = []
    for field in TRIP_SCHEMA.fields:
        name = field.name
        if name not in dtypes:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
        elif name in (PICKUP, DROPOFF):
            cols.append(parse_timestamp(F.col(name), dtypes[name], time_format).alias(name))
        elif name in FLOAT_COLUMNS:
            cols.append(null_if_nan(F.col(name).cast(T.FloatType())).alias(name))
        else:
            cols.append(F.col(name).cast(field.dataType).alias(name))
    return df.select(*cols, *carry)


def read_trip_files(spark: SparkSession, paths: Iterable[str], time_format: str = TIME_FORMAT) -> DataFrame:
    """Read raw trip files of one or more layouts into the unified schema.

    Each path (a file, folder or glob) is read and typed on its own, then the
    parts are combined by name.  The row count equals the sum of the inputs'.
    """
    parts = [to_trip_schema(spark.read.parquet(p), time_format) for p in paths]
    if not parts:
        raise FileNotFoundError("no trip files given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# A monthly file, or a folder of its parts: its name, and the month after the last ``_`` in it.
_FILE_NAME = r"([^/]+\.parquet)(?:/[^/]+)?$"
FILE_MONTH = r"_([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$"


def stored_schemas(spark: SparkSession, paths: Iterable[str]) -> dict[str, T.StructType]:
    """The schema of each Parquet file (or folder of parts), from its footer alone."""
    paths = list(paths)
    with ThreadPoolExecutor(32) as pool:
        return dict(zip(paths, pool.map(lambda path: spark.read.parquet(path).schema, paths)))


def read_monthly_files(spark: SparkSession, schemas: dict[str, T.StructType], time_format: str = TIME_FORMAT) -> DataFrame:
    """Trips of monthly files in the unified schema, with the ``file_name`` that each row is from.

    ``schemas`` holds the paths, as ``stored_schemas`` gives them.  Files with
    equal column names and types are scanned together, so the plan grows with
    the number of layouts, not of files, and a file's rows don't depend on
    the files beside it.  The month is the text between the last ``_`` of the
    file name and its extension; ``source_month`` is NULL where that is none.
    """
    layouts: dict[tuple, list[str]] = {}
    for path, schema in schemas.items():
        layouts.setdefault(tuple(sorted((f.name, f.dataType.simpleString()) for f in schema.fields)), []).append(path)
    if not layouts:
        raise FileNotFoundError("no trip files given")
    out = None
    for paths in layouts.values():
        raw = spark.read.parquet(*paths).withColumn("file_path", F.col("_metadata.file_path")).drop("source_month")
        typed = to_trip_schema(raw.join(F.broadcast(file_months(raw)), "file_path"), time_format, carry=("file_name",))
        out = typed if out is None else out.unionByName(typed)
    return out


def file_months(raw: DataFrame) -> DataFrame:
    """``file_name`` and ``source_month`` of every ``file_path`` in ``raw``, as plain values.

    As expressions on the path, Spark would work them out again for each row
    and for each rule that reads the month.
    """
    months = []
    for (path,) in raw.select("file_path").distinct().collect():
        name = re.search(_FILE_NAME, unquote(path)).group(1)  # file paths are percent-encoded
        month = re.search(FILE_MONTH, name)
        months.append((path, name, month and month.group(1)))
    return raw.sparkSession.createDataFrame(months, "file_path string, file_name string, source_month string")


def in_year(year: int) -> Column:
    """Rows whose file month lies in ``year``; a prefix test that Parquet can push down."""
    return F.col("source_month").startswith(f"{int(year):04d}-")


def in_months(months: Iterable[str]) -> Column:
    """Rows whose file month (``yyyy-MM``) is one of ``months``."""
    return F.col("source_month").isin(list(months))
