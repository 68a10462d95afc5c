"""Views of where trips go and how many are under way at once, and trips that were reported twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources.trips import DROPOFF, PICKUP

#: Rows that agree in these columns report the same trip.
SAME_TRIP = ["VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "total_amount"]

#: Those of them that are no floats. Clean trips dealt out by these need no further shuffle to find repeats.
TIMES_AND_ZONES = [PICKUP, DROPOFF, "PULocationID", "DOLocationID"]

HOUR = 3_600_000_000  # microseconds


def reported_again(clean: DataFrame) -> DataFrame:
    """Trips with more than one clean row: their number, the columns that differ, the money counted too often.

    Null equals null.  Whether a column differs is read off its least and
    greatest value and its number of nulls, so no rows are compared in pairs.
    Trips with a single row, nearly all, are left out before that.
    """
    others = sorted(c for c in clean.columns if c not in SAME_TRIP)
    rows = F.count(F.lit(1))

    def differs(c: str):
        some_null = (F.count(c) > 0) & (F.count(c) < rows)
        return F.when(some_null | F.coalesce(F.min(c) != F.max(c), F.lit(False)), F.lit(c))

    # sorted by the time first, as few trips share it
    same_trip = Window.partitionBy(*TIMES_AND_ZONES, *(c for c in SAME_TRIP if c not in TIMES_AND_ZONES))
    repeated = clean.withColumn("n_rows", rows.over(same_trip)).where("n_rows > 1")
    groups = repeated.groupBy(*SAME_TRIP).agg(rows.alias("reports"), F.array_compact(F.array(*map(differs, others))).alias("differing_columns"))
    excess = (F.col("reports") - 1) * F.col("total_amount").cast("double")
    return groups.withColumn("excess_money", excess)


def in_progress(clean: DataFrame) -> DataFrame:
    """Mean and peak number of trips under way in every clock hour, hours without any included.

    A trip is cut at the full hours.  Each piece adds one where it begins and
    takes one away where it ends; those changes are summed per moment, so the
    running count of an hour passes over its distinct moments and not over
    its trips.
    """
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    times = clean.select(*(F.timestamp_diff("MICROSECOND", start, F.col(c)).alias(name) for c, name in ((PICKUP, "begin"), (DROPOFF, "end"))))
    hours = F.sequence(F.expr(f"begin div {HOUR}"), F.expr(f"(end - 1) div {HOUR}"))
    pieces = times.where("end > begin").select("*", F.explode(hours).alias("slot"))
    first = F.greatest(F.col("begin") - F.col("slot") * HOUR, F.lit(0))
    last = F.least(F.col("end") - F.col("slot") * HOUR, F.lit(HOUR))
    changes = pieces.select("slot", F.explode(F.array(F.struct(first.alias("at"), F.lit(1).alias("by")), F.struct(last.alias("at"), F.lit(-1).alias("by")))).alias("change"))
    moments = changes.groupBy("slot", "change.at").agg(F.sum("change.by").alias("by"))
    running = F.sum("by").over(Window.partitionBy("slot").orderBy("at"))
    # each unit of change counts for the rest of the hour, so the sum is the time under way
    busy = moments.withColumn("running", running).groupBy("slot").agg(
        (F.sum(F.col("by") * (HOUR - F.col("at"))) / HOUR).alias("mean_in_progress"), F.max("running").alias("peak_in_progress")
    )
    span = times.where("end > begin").agg(F.min("begin").alias("a"), F.max("end").alias("b")).where("a is not null")
    slots = span.select(F.explode(F.sequence(F.expr(f"a div {HOUR}"), F.expr(f"(b - 1) div {HOUR}"))).alias("slot"))
    return slots.join(busy, "slot", "left").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.expr("slot div 24").cast("int")).alias("date"),
        (F.col("slot") % 24).cast("int").alias("hour"),
        F.coalesce("mean_in_progress", F.lit(0.0)).alias("mean_in_progress"),
        F.coalesce("peak_in_progress", F.lit(0)).cast("bigint").alias("peak_in_progress"),
    )


def zone_flows(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone pairs with the flow back, the share of each destination and zone names.

    ``pairs`` has a row per (PULocationID, DOLocationID) with trips and
    measures; ``zones`` has one row per LocationID.
    """
    pickup, dropoff = F.col("PULocationID"), F.col("DOLocationID")
    both_ways = F.sum("trips").over(Window.partitionBy(F.least(pickup, dropoff), F.greatest(pickup, dropoff)))
    out = pairs.withColumn("return_trips", F.when(pickup == dropoff, F.col("trips")).otherwise(both_ways - F.col("trips")))
    out = out.withColumn("destination_pct", F.lit(100.0) * F.col("trips") / F.sum("trips").over(Window.partitionBy(pickup)))

    def named(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.join(zones.select(F.col("LocationID").alias(key), F.col("Zone").alias(name)), key, "left")

    named_pairs = reduce(lambda df, kn: named(df, *kn), [("PULocationID", "pickup_zone"), ("DOLocationID", "dropoff_zone")], out)
    return named_pairs.select(
        "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trips", "return_trips", "destination_pct", "duration_p50", "distance_p50", "total_money"
    )
