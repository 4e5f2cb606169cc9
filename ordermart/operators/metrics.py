"""Daily restaurant metrics and city-day metrics over enriched orders.

Only rows whose status is exactly ``DELIVERED`` count. Aggregation is partial on the map
side and final after one shuffle on the group keys, so a restaurant with a large share
of all orders is pre-aggregated in every task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import delivered, delivery_seconds, flagged_late, mean_minutes
from ordermart.schemas import DELIVERED, GOLD_KEYS


def late_rule(late_after_mins: float | None = None) -> Column:
    """The source's flag by default; with a threshold, late when the whole-second
    duration in minutes is strictly above it (missing times are not late)."""
    if late_after_mins is None:
        return flagged_late()
    return delivery_seconds() > F.lit(float(late_after_mins) * 60.0)


def restaurant_day(silver: DataFrame, status: str = DELIVERED,
                   late_after_mins: float | None = None) -> DataFrame:
    """One row per (dt, restaurant_id, restaurant_name, cuisine, city) with deliveries."""
    seconds = delivery_seconds()
    grouped = (silver.where(delivered(status))
               .groupBy(*GOLD_KEYS)
               .agg(F.count(F.lit(1)).alias("orders_delivered"),
                    F.sum("order_value").cast("decimal(28,2)").alias("gmv"),
                    mean_minutes(seconds).alias("avg_delivery_mins"),
                    F.count_if(late_rule(late_after_mins)).alias("late_count")))
    return grouped.select(
        *GOLD_KEYS, "orders_delivered", "gmv", "avg_delivery_mins", "late_count",
        (F.col("late_count") / F.col("orders_delivered")).alias("late_rate"),
        F.round("gmv", 2).cast("decimal(28,2)").alias("gmv_rounded"),
    )


def city_day(silver: DataFrame, status: str = DELIVERED) -> DataFrame:
    """One row per (dt, city): active restaurants, orders, value, mean delivery time.

    The mean is weighted per order, unlike the reports that average daily rows.
    """
    seconds = delivery_seconds()
    return (silver.where(delivered(status))
            .groupBy("dt", "city")
            .agg(F.count_distinct("restaurant_id").alias("active_restaurants"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.sum("order_value").cast("decimal(28,2)").alias("total_gmv"),
                 mean_minutes(seconds).alias("avg_delivery_time")))
