"""Forecasts of a whole, its parts and their parts that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(zones: DataFrame, groups: DataFrame, whole: DataFrame, group: str, zone: str, value: str, by: str) -> DataFrame:
    """Values for the zones that change all forecasts least, in the sum of squares, and add up at every level.

    ``zones`` has ``value`` per (``by``, ``group``, ``zone``), ``groups`` per
    (``by``, ``group``) and ``whole`` per ``by``.  The new values of groups and
    whole are the sums of their zones'.  A NULL group is a group like others.

    Let a group have n zones whose forecasts sum to z, an own forecast y, and
    let w be the whole's.  The least squares put the group's sum at
    (z + n (y + w - t)) / (1 + n), where t is the sum of all groups; this
    gives t, then each group's sum, then each zone's value.
    """
    sums = zones.groupBy(by, group).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("z"))
    own, all_of = groups.select(F.col(by).alias("_by"), F.col(group).alias("_group"), F.col(value).alias("y")), whole.select(by, F.col(value).alias("w"))
    sums = sums.join(own, (F.col(by) == F.col("_by")) & F.col(group).eqNullSafe(F.col("_group"))).drop("_by", "_group").join(all_of, by)
    n = F.col("n")
    totals = sums.groupBy(by).agg((F.sum((F.col("z") + n * (F.col("y") + F.col("w"))) / (1 + n)) / (1 + F.sum(n / (1 + n)))).alias("t"))
    sums = sums.join(totals, by).withColumn("s", (F.col("z") + n * (F.col("y") + F.col("w") - F.col("t"))) / (1 + n))
    shifts = sums.select(F.col(by).alias("_by"), F.col(group).alias("_group"), (F.col("y") + F.col("w") - F.col("s") - F.col("t")).alias("_shift"))
    joined = zones.join(shifts, (F.col(by) == F.col("_by")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn("forecast", F.col(value) + F.col("_shift")).drop("_by", "_group", "_shift")
