"""Column expressions shared by the operators: derived measures, calendar keys, labels."""

from fareline.functions.columns import (
    DOW_LABELS,
    PAYMENT_LABELS,
    calendar_keys,
    duration_minutes,
    label,
    null_if_nan,
    null_non_finite,
    safe_ratio,
    speed_mph,
)

__all__ = [
    "DOW_LABELS",
    "PAYMENT_LABELS",
    "calendar_keys",
    "duration_minutes",
    "label",
    "null_if_nan",
    "null_non_finite",
    "safe_ratio",
    "speed_mph",
]
