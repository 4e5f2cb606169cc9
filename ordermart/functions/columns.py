"""Scalar and aggregate column expressions for order rows.

Durations are computed on whole seconds: each timestamp is floored to its second before
subtracting, so 11:00:00.9 to 11:15:30.1 is 930 seconds. ``unix_timestamp`` on a
zone-less timestamp does exactly that, whatever the session time zone. Means of
durations are one division of an exact integer sum, so they do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.schemas import DELIVERED


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivery_seconds(order_ts="order_ts", delivered_ts="delivered_ts") -> Column:
    """Whole seconds from order to hand-over; NULL if either time is missing."""
    return F.unix_timestamp(_col(delivered_ts)) - F.unix_timestamp(_col(order_ts))


def delivery_minutes(order_ts="order_ts", delivered_ts="delivered_ts") -> Column:
    """Delivery time in minutes (whole seconds / 60); negative values are kept."""
    return delivery_seconds(order_ts, delivered_ts) / F.lit(60.0)


def mean_minutes(seconds: Column) -> Column:
    """Aggregate: mean of ``seconds`` in minutes over non-null values, NULL if none."""
    return F.try_divide(F.sum(seconds), F.count(seconds) * F.lit(60.0))


def delivered(status: str = DELIVERED) -> Column:
    """Rows whose status is exactly ``status`` (case and spaces matter)."""
    return F.col("status") == F.lit(status)


def flagged_late() -> Column:
    """The source's late flag: only 1 is late; 0, 2 and NULL are on time."""
    return F.col("late_delivery") == F.lit(1)


def day_of(ts="order_ts") -> Column:
    """Calendar date of a timestamp; NULL stays NULL."""
    return F.to_date(_col(ts))


def drop_date(batch_dt="batch_dt") -> Column:
    """Date of a drop label written day-month-year without padding, e.g. ``2-4-2026``."""
    return F.try_to_date(_col(batch_dt), "d-M-yyyy")


def half_up_ratio(numerator: Column, denominator: Column, scale: int = 100,
                  places: int = 2) -> Column:
    """``round(scale * numerator / denominator, places)`` rounded half up, exactly.

    Works on non-negative integer counts with integer arithmetic, so the result is the
    double closest to the exact decimal answer. NULL when the denominator is 0 or NULL.
    """
    unit = 10 ** places
    num = numerator.cast("long") * F.lit(2 * scale * unit) + denominator.cast("long")
    den = denominator.cast("long") * F.lit(2)
    # floor(num / den) on longs: subtract the remainder, then divide exactly.
    quotient = F.round((num - F.pmod(num, den)) / den)
    return F.when(den > 0, quotient / F.lit(float(unit)))


def nulls_last(*cols: str, descending: tuple[str, ...] = ()) -> list[Column]:
    """Sort expressions with NULLs last in both directions."""
    return [F.desc_nulls_last(c) if c in descending else F.asc_nulls_last(c) for c in cols]
