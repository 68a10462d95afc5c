"""Data-quality rules, cleaning and quality reports for trip records.

The thirteen rules are named Boolean columns.  Two profiles exist: the
``standard`` profile used to clean the monthly files, and the tighter
``strict`` profile used to audit one month by hand.  A comparison with a
missing value fails the rule (``coalesce(rule, false)``), and NaN is turned
into NULL before any comparison because Spark orders NaN above all numbers.

Cleaning needs one shuffle: rows are grouped by their full content (after
typing and fills), which both removes exact repeats and counts them.  The
same grouped frame feeds the clean table (valid distinct rows) and the QA
report (failures weighted by copies, drops = rows - distinct valid rows).
For the report, map-side partial aggregation collapses heavily repeated rows
before the exchange, so a row repeated millions of times does not make a hot
task.  ``clean`` deals the rows out first, since hardly any repeat and a task
would hold all the rows it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import duration_minutes, null_if_nan, speed_mph
from fareline.sources.trips import DROPOFF, PICKUP, TRIP_COLUMNS, parse_timestamp

# Rule flags in report order.
RULE_NAMES = [
    "qa_dropoff_after_pickup",
    "qa_timedate",
    "qa_duration",
    "qa_distance",
    "qa_speed",
    "qa_payment_type",
    "qa_total_amount",
    "qa_tip_amount",
    "qa_non_neg_amount",
    "qa_locationID",
    "qa_ratecodeID",
    "qa_vendorID",
    "qa_passenger_count",
]

# Default fills applied before the rules.
DEFAULT_FILLS = {
    "passenger_count": 1,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0,
    "airport_fee": 0,
}

# Vendor codes accepted by both profiles.
VALID_VENDORS = [1, 2, 6, 7]

#: Raw rows that one task of ``clean`` groups, about 250 MB.
TASK_ROWS = 500_000

CLEAN_COLUMNS = TRIP_COLUMNS + ["trip_duration", "avg_speed"]
FLAGGED_COLUMNS = CLEAN_COLUMNS + RULE_NAMES + ["is_valid_trip"]


def fill_defaults(df: DataFrame, values: dict | None = None) -> DataFrame:
    """Fill missing codes and surcharges with their defaults (only columns present)."""
    values = DEFAULT_FILLS if values is None else values
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.fillna(present) if present else df


def derive_measures(df: DataFrame, guarded: bool = True) -> DataFrame:
    """Add ``trip_duration`` (minutes) and ``avg_speed`` (mph).

    Guarded speed is 0 for a non-positive duration and for a missing result.
    Unguarded speed is the plain ratio, NULL where infinite or undefined, then
    filled with 0.
    """
    dur = duration_minutes(PICKUP, DROPOFF)
    df = df.withColumn("trip_duration", dur)
    speed = speed_mph(F.col("trip_distance"), F.col("trip_duration"), guarded=guarded)
    if not guarded:
        speed = F.coalesce(speed, F.lit(0.0))
    return df.withColumn("avg_speed", speed)


def _month_bounds() -> tuple[Column, Column]:
    # a plain cast, since parsing by a pattern takes longer than all rules together
    start = F.concat(F.col("source_month"), F.lit("-01")).cast("date")
    return start.cast("timestamp_ntz"), F.add_months(start, 1).cast("timestamp_ntz")


def _between(c: Column, lo, hi) -> Column:
    return (c >= lo) & (c <= hi)


def standard_rules() -> list[tuple[str, Column]]:
    """The thirteen rules of the monthly cleaning job, as (flag name, passes-when).

    NaN counts as missing in every comparison, even where typing left it in.
    """
    def n(c: str) -> Column:
        return null_if_nan(F.col(c))

    dur = F.col("trip_duration")
    dist = n("trip_distance")
    total = n("total_amount")
    start, end = _month_bounds()
    pickup = F.col(PICKUP)
    charges = ["fare_amount", "extra", "mta_tax", "improvement_surcharge", "tolls_amount", "congestion_surcharge", "airport_fee"]
    return [
        ("qa_dropoff_after_pickup", dur > 0),
        ("qa_timedate", (pickup >= start) & (pickup < end)),
        ("qa_duration", (dur > 0) & (dur < 600)),
        ("qa_distance", (dist > 0) | ((dist == 0) & (total > 0))),
        ("qa_speed", _between(n("avg_speed"), 0, 70)),
        ("qa_payment_type", _between(n("payment_type"), 0, 4)),
        ("qa_total_amount", (total > 0) & (total < 1000)),
        ("qa_tip_amount", (n("tip_amount") >= 0) & (n("tip_amount") <= total)),
        ("qa_non_neg_amount", reduce(lambda a, b: a & b, [n(c) >= 0 for c in charges])),
        (
            "qa_locationID",
            (F.col("PULocationID") > 0)
            & (F.col("PULocationID") <= 263)
            & (F.col("DOLocationID") > 0)
            & (F.col("DOLocationID") <= 265),
        ),
        ("qa_ratecodeID", (n("RatecodeID") > 0) & (n("RatecodeID") <= 6)),
        ("qa_vendorID", n("VendorID").isin(VALID_VENDORS)),
        ("qa_passenger_count", _between(n("passenger_count"), 0, 9)),
    ]


def strict_rules() -> list[tuple[str, Column]]:
    """The tighter audit profile, with the same flag names.

    Columns keep their original types, so NaN is made NULL inside each
    comparison rather than by a cast.
    """
    def n(c: str) -> Column:
        return null_if_nan(F.col(c))

    dur = F.col("trip_duration")
    total = n("total_amount")
    start, end = _month_bounds()
    pickup = F.col(PICKUP)
    non_neg = ["tip_amount", "extra", "mta_tax", "improvement_surcharge", "tolls_amount", "congestion_surcharge", "airport_fee"]
    return [
        ("qa_dropoff_after_pickup", dur > 0),
        ("qa_timedate", (pickup >= start) & (pickup < end)),
        ("qa_duration", (dur > 0) & (dur < 300)),
        ("qa_distance", n("trip_distance") > 0),
        ("qa_speed", (F.col("avg_speed") > 0) & (F.col("avg_speed") <= 30)),
        ("qa_payment_type", _between(n("payment_type"), 0, 6)),
        ("qa_total_amount", (total > 0) & (total < 300)),
        ("qa_tip_amount", (n("tip_amount") >= 0) & (n("tip_amount") <= n("fare_amount"))),
        ("qa_non_neg_amount", reduce(lambda a, b: a & b, [n("fare_amount") > 0] + [n(c) >= 0 for c in non_neg])),
        (
            "qa_locationID",
            (F.col("PULocationID") > 0)
            & (F.col("PULocationID") <= 263)
            & (F.col("DOLocationID") > 0)
            & (F.col("DOLocationID") <= 265),
        ),
        ("qa_ratecodeID", (n("RatecodeID") > 0) & (n("RatecodeID") <= 6)),
        ("qa_vendorID", n("VendorID").isin(VALID_VENDORS)),
        ("qa_passenger_count", (n("passenger_count") > 0) & (n("passenger_count") <= 8)),
    ]


def flag_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add one never-null Boolean per rule and ``is_valid_trip`` (all rules hold)."""
    flags = {name: F.coalesce(rule, F.lit(False)) for name, rule in rules}
    df = df.withColumns(flags)
    valid = reduce(lambda a, b: a & b, [F.col(name) for name, _ in rules])
    return df.withColumn("is_valid_trip", valid)


def prepare(typed: DataFrame) -> DataFrame:
    """Fills, then derived measures, on rows of the unified trip schema."""
    return derive_measures(fill_defaults(typed))


def flag_trips(typed: DataFrame) -> DataFrame:
    """Every row of ``typed`` with derived measures, fills, the standard flags and validity."""
    return flag_rules(prepare(typed), standard_rules()).select(*FLAGGED_COLUMNS)


def distinct_flagged(typed: DataFrame) -> DataFrame:
    """Distinct filled rows with their number of ``copies``, measures and standard flags.

    Rows identical after typing and fills (NULL equal to NULL) collapse into
    one.  The measures and flags are functions of the row, so they are
    computed after the grouping, on fewer rows.
    """
    filled = fill_defaults(typed)
    grouped = filled.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return flag_rules(derive_measures(grouped), standard_rules())


def clean_rows(flagged_distinct: DataFrame) -> DataFrame:
    """Valid distinct rows, without flags: the clean trip table.

    The test is tied to the ``copies`` aggregate so that Catalyst keeps it
    after the dedup exchange: pushed below, it would be rewritten over the
    raw columns and re-derive (and re-parse) the measures once per rule.
    """
    keep = F.when(F.col("copies") > 0, F.col("is_valid_trip")).otherwise(F.lit(False))
    return flagged_distinct.where(keep).select(*CLEAN_COLUMNS)


def clean(typed: DataFrame, deal_by: list[str] = TRIP_COLUMNS) -> DataFrame:
    """Type-checked raw rows to clean trips: fills, measures, rules, valid rows once each.

    As ``clean_rows`` of ``distinct_flagged``, but the rules are aggregates of
    the grouping, a few at a time.  Spark compiles each to a short method; as
    one filter they make a method too long for the JVM to compile, which then
    takes several times as long.  Rows are grouped only once dealt out, to more
    tasks as they get more, so the memory of a task stays the same.
    Clean trips that agree in ``deal_by`` are left in one partition, so a grouping
    by these columns needs no further shuffle.
    """
    rules = [F.coalesce(rule, F.lit(False)) for _, rule in standard_rules()]
    checks = {f"__ok_{i}": reduce(lambda a, b: a & b, rules[i : i + 3]) for i in range(0, len(rules), 3)}
    tasks = typed.count() // TASK_ROWS
    # with few rows Spark picks the number of tasks better itself
    number = [tasks] if tasks > typed.sparkSession.sparkContext.defaultParallelism else []
    dealt = derive_measures(fill_defaults(typed).repartition(*number, *deal_by))
    grouped = dealt.groupBy(*TRIP_COLUMNS).agg(*(F.bool_and(c).alias(name) for name, c in checks.items()))
    return derive_measures(grouped.where(reduce(lambda a, b: a & b, map(F.col, checks)))).select(*CLEAN_COLUMNS)


def pct(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded to 2 decimals, halves to even."""
    return F.rint((part / total * F.lit(100.0)) * F.lit(100.0)) / F.lit(100.0)


def qa_summary(flagged_distinct: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Failure percent per rule and dropped rows per group (default: file month).

    Input is ``distinct_flagged`` output, so every count is weighted by
    ``copies`` and dropped = rows - distinct valid rows (each extra copy of a
    valid row counts as dropped).  Rules overlap, so percentages need not
    add up.
    """
    return qa_percentages(rule_counts(flagged_distinct, by or ["source_month"]), by)


def rule_counts(flagged_distinct: DataFrame, by: list[str]) -> DataFrame:
    """As ``failure_counts``, from distinct rows weighted by ``copies``, plus ``clean_rows``."""
    copies = F.col("copies")
    aggs = [F.sum(copies).alias("total_rows")]
    aggs += [F.sum(F.when(~F.col(r), copies).otherwise(F.lit(0))).alias(f"{r}_fail_count") for r in RULE_NAMES]
    aggs.append(F.sum(F.when(F.col("is_valid_trip"), F.lit(0)).otherwise(copies)).alias("invalid_count"))
    aggs.append(F.count_if(F.col("is_valid_trip")).alias("clean_rows"))
    return flagged_distinct.groupBy(*by).agg(*aggs)


def stored_counts(flagged: DataFrame, clean: DataFrame) -> DataFrame:
    """``rule_counts`` per file month from all flagged raw rows and the clean table already written for them.

    Neither side shuffles rows: both are counted where they are read.
    """
    kept = clean.groupBy("source_month").agg(F.count(F.lit(1)).alias("clean_rows"))
    counts = failure_counts(flagged, ["source_month"]).join(kept, "source_month", "left")
    return counts.withColumn("clean_rows", F.coalesce("clean_rows", F.lit(0)))


def qa_percentages(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The columns of ``qa_summary`` from ``rule_counts``."""
    total = F.col("total_rows")
    dropped = (total - F.col("clean_rows")).cast("bigint")
    out = [F.col(c) for c in by or ["source_month"]] + [total.cast("bigint").alias("total_rows")]
    out += [pct(F.col(f"{r}_fail_count"), total).alias(f"{r}_fail_pct") for r in RULE_NAMES]
    out += [dropped.alias("total_dropped_count"), pct(dropped, total).alias("total_dropped_pct")]
    return counts.select(*out).withColumnRenamed("source_month", "month")


def lineage_counts(flagged_distinct: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Where every raw row went, per group (default: file month), as whole counts.

    Input is ``distinct_flagged`` output.  ``raw_rows`` splits into
    ``invalid_rows`` (rows failing at least one rule, every copy counted),
    ``repeat_rows_removed`` (extra copies of valid rows) and ``clean_rows``
    (distinct valid rows, the rows written to the clean table), so the three
    add up to ``raw_rows``.  ``<rule>_fail_rows`` counts rows failing each
    rule; rules overlap, so these may add up to more than ``invalid_rows``.
    """
    return lineage_columns(rule_counts(flagged_distinct, by or ["source_month"]), by)


def lineage_columns(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The columns of ``lineage_counts`` from ``rule_counts``."""
    out = [F.col(c) for c in by or ["source_month"]] + [F.col("total_rows").cast("bigint").alias("raw_rows")]
    out += [F.col(f"{r}_fail_count").cast("bigint").alias(f"{r}_fail_rows") for r in RULE_NAMES]
    repeats = F.col("total_rows") - F.col("invalid_count") - F.col("clean_rows")
    out += [F.col("invalid_count").cast("bigint").alias("invalid_rows"), repeats.cast("bigint").alias("repeat_rows_removed"), F.col("clean_rows")]
    return counts.select(*out).withColumnRenamed("source_month", "month")


def failure_counts(flagged: DataFrame, by: list[str]) -> DataFrame:
    """Rows, failures per rule and invalid rows per group, repeats counted each time."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(~F.col(r)).alias(f"{r}_fail_count") for r in RULE_NAMES]
    aggs.append(F.count_if(~F.col("is_valid_trip")).alias("invalid_count"))
    return flagged.groupBy(*by).agg(*aggs)


def original_measures(raw: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """A raw layout as it arrived, with parsed timestamps, duration and unguarded speed.

    Types are not narrowed and nothing is filled; ``avg_speed`` is NULL where
    the ratio is infinite or undefined.
    """
    dtypes = dict((f.name, f.dataType) for f in raw.schema.fields)
    df = raw.withColumns({c: parse_timestamp(F.col(c), dtypes[c], time_format) for c in (PICKUP, DROPOFF)})
    df = df.withColumn("trip_duration", duration_minutes(PICKUP, DROPOFF))
    return df.withColumn("avg_speed", speed_mph(F.col("trip_distance"), F.col("trip_duration"), guarded=False))


def strict_flags(raw: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Strict-profile flags over raw rows in their original types (no narrowing, no dedup).

    A layout without ``airport_fee`` gets a NULL one, which the fills turn into 0.
    """
    df = original_measures(raw, time_format)
    if "airport_fee" not in df.columns:
        df = df.withColumn("airport_fee", F.lit(None).cast("double"))
    df = fill_defaults(df, dict(DEFAULT_FILLS, avg_speed=0.0))
    return flag_rules(df, strict_rules())


def missing_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One aggregate row: the number of NULL or NaN values per column."""
    dtypes = dict((f.name, f.dataType.typeName()) for f in df.schema.fields)

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)

    return df.agg(*[missing(c) for c in columns], F.count(F.lit(1)).alias("__rows"))

