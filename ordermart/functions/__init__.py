"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from ordermart.functions.columns import (
    day_of,
    delivered,
    delivery_minutes,
    delivery_seconds,
    drop_date,
    flagged_late,
    half_up_ratio,
    mean_minutes,
    nulls_last,
)

__all__ = [
    "day_of",
    "delivered",
    "delivery_minutes",
    "delivery_seconds",
    "drop_date",
    "flagged_late",
    "half_up_ratio",
    "mean_minutes",
    "nulls_last",
]
