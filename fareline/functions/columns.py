"""Column-level building blocks.

All helpers return Catalyst expressions, so they stay inside whole-stage
code generation.  Two details matter for fidelity with the trip rules:

* Spark orders NaN above every number, so ``NaN > 0`` is true.  Values that
  feed a rule are turned into NULL first (``null_if_nan``) and every rule is
  wrapped in ``coalesce(rule, false)``.
* ANSI mode raises on division by zero, so ratios go through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weekday labels, Monday = 0.
DOW_LABELS = {0: "Mon", 1: "Tue", 2: "Wed", 3: "Thu", 4: "Fri", 5: "Sat", 6: "Sun"}

# Payment type codes of the trip records and their names.
PAYMENT_LABELS = {0: "Unknown", 1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL; other values (NULL included) pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def null_non_finite(c: str | Column) -> Column:
    """NaN, +inf and -inf become NULL."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional minutes (seconds first, then / 60); may be negative."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return (micros / F.lit(1e6)) / F.lit(60.0)


def speed_mph(distance: str | Column, minutes: str | Column, guarded: bool = True) -> Column:
    """Average speed in miles per hour.

    Guarded: ``distance / (minutes / 60)`` when ``minutes > 0`` else 0, and a
    missing or NaN result becomes 0.  Unguarded: the plain ratio, with an
    infinite or undefined result returned as NULL (callers fill it).
    """
    distance, minutes = _col(distance), _col(minutes)
    ratio = F.try_divide(distance.cast("double"), minutes / F.lit(60.0))
    if not guarded:
        return null_non_finite(ratio)
    return F.coalesce(null_if_nan(F.when(minutes > 0, ratio).otherwise(F.lit(0.0))), F.lit(0.0))


def safe_ratio(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """``num / den``, with ``default`` where the ratio is infinite or undefined."""
    return F.coalesce(null_non_finite(F.try_divide(_col(num), _col(den))), F.lit(default))


def label(c: str | Column, mapping: dict) -> Column:
    """Map codes to text; an unknown code gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def calendar_keys(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Add ``date``, ``month`` (yyyy-MM), ``week_start`` (Monday), ``dow`` (Monday 0) and ``hour``."""
    t = F.col(ts)
    return df.withColumns(
        {
            "date": F.to_date(t),
            "month": F.date_format(t, "yyyy-MM"),
            "week_start": F.trunc(F.to_date(t), "week"),
            "dow": F.weekday(F.to_date(t)),
            "hour": F.hour(t),
        }
    )
