"""Sinks and file helpers: partitioned Parquet, single-file CSV reports, CSV reads.

Output folders default to a fresh run folder under the shared folder the
cluster names in ``spark.checkpoint.dir`` (or ``spark.fareline.outputDir``
when set), never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "spark.fareline.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local session without the
    setting gets a fresh folder of its own (as in tests); a cluster session
    without it is an error, since executors cannot share a local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="fareline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/fareline-runs"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def write_partitioned(df: DataFrame, path: str, by: str = "source_month", only_present: bool = False) -> None:
    """Write Parquet partitioned by ``by``; rows are dealt by it first, so the files follow the data's size.

    A partition value without rows writes nothing.  ``only_present`` switches
    to dynamic partition overwrite: only partitions present in ``df`` are
    replaced and the rest of the table stays as it was.  Each partition
    commit goes through Spark's output committer, so a stopped run leaves the
    previous contents of its partitions in place.
    """
    w = df.hint("rebalance", F.col(by)).write.mode("overwrite").partitionBy(by)
    if only_present:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_report_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a small report as one CSV file with a header, replacing the previous one.

    Reports are bounded (months x rules, days, zones), so they are gathered
    into one ordered part; never use this for trip-level data.
    """
    out = df.repartition(1)  # behind a shuffle, so the report is still computed by all tasks
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType | str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV report written by ``write_report_csv`` with an explicit schema."""
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select(*columns) if columns else df


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has run to its end."""
    store, marker = stored_at(spark, f"{path}/_SUCCESS")
    return store.exists(marker)


def stored_at(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared output folder and read it back.

    Later stages then restart from storage, not from the raw scan, if an
    executor is lost.  Unlike an eager ``checkpoint()``, the plan runs once.
    The folder goes when the application ends, also after a failed job; a
    result to keep is written elsewhere.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    store, place = stored_at(spark, path)
    store.mkdirs(place)  # only what exists can be marked for removal
    store.deleteOnExit(place)
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)
