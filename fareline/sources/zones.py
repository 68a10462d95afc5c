"""The zone lookup as a join-ready dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The lookup rows with their position in storage (file name, row index)."""
    return spark.read.parquet(path).select(
        *ZONE_COLUMNS,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def current_zones(lookup: DataFrame) -> DataFrame:
    """One row per ``LocationID``: the entry stored last wins, names kept as stored.

    ``lookup`` must carry the ``_file`` and ``_row`` position columns of
    ``read_zone_lookup``.  ``max_by`` is an ordinary aggregate with a partial
    step, so no window or sort over the table is needed.
    """
    payload = F.struct(*[F.col(c) for c in ZONE_COLUMNS[1:]])
    order = F.struct(F.col("_file"), F.col("_row"))
    return (
        lookup.groupBy("LocationID")
        .agg(F.max_by(payload, order).alias("z"))
        .select("LocationID", "z.Borough", "z.Zone", "z.service_zone")
    )


def with_zone_names(df: DataFrame, zones: DataFrame, key: str, name_col: str = "zone_name") -> DataFrame:
    """Left-join the zone name onto ``key``; an unknown ID gives NULL.

    ``zones`` must hold one row per ID (``current_zones``).  No broadcast is
    forced: adaptive execution broadcasts the lookup after measuring it, and
    a lookup that grew past the threshold is joined by shuffle instead.
    """
    names = zones.select(F.col("LocationID").alias(key), F.col("Zone").alias(name_col))
    return df.join(names, on=key, how="left")
