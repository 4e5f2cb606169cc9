"""Daily series and per-restaurant sequences.

Sequences are reduced before they are ordered: a restaurant's orders become its active
days or its bursts per hour before any window runs per restaurant, so a window's
partition is bounded by the calendar, not by how many orders a restaurant receives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import day_of, delivered


def filled_city_series(city_day: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every (city, day) from ``first`` to ``last`` for each non-null city, with the
    delivered orders and value of that day, zero when there were none.

    The grid is generated per city with ``sequence``/``explode`` and matched to the
    metrics with an equi-join on (city, day).
    """
    metrics = (city_day.where(F.col("dt").isNotNull() & F.col("city").isNotNull())
               .select(F.col("city").alias("_city"), F.col("dt").alias("_day"),
                       "total_orders", "total_gmv"))
    grid = (city_day.where(F.col("city").isNotNull()).select("city").distinct()
            .select("city", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")))
    joined = grid.join(metrics, (grid["city"] == metrics["_city"]) & (grid["day"] == metrics["_day"]), "left")
    return joined.select(
        "city", "day",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.coalesce(F.col("total_gmv"), F.lit(0)).cast("decimal(28,2)").alias("gmv"))


def rolling_7d(series: DataFrame) -> DataFrame:
    """Trailing seven-day sums per city over a gap-free daily series."""
    trailing = Window.partitionBy("city").orderBy("day").rowsBetween(-6, 0)
    return series.select(
        "city", "day",
        F.sum("delivered_orders").over(trailing).alias("orders_7d"),
        F.sum("gmv").over(trailing).cast("decimal(38,2)").alias("gmv_7d"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("days_in_window"))


def anomaly_days(series: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Days whose value is more than ``z_limit`` population deviations from the mean
    of the previous seven days."""
    previous = Window.partitionBy("city").orderBy("day").rowsBetween(-7, -1)
    value = F.col("gmv").cast("double")
    stats = series.select(
        "city", "day", "gmv",
        F.count(F.lit(1)).over(previous).alias("_days"),
        F.avg(value).over(previous).alias("mean_7d"),
        F.stddev_pop(value).over(previous).alias("std_7d"))
    z = F.when(F.col("std_7d") != 0, (value - F.col("mean_7d")) / F.col("std_7d"))
    return (stats.where(F.col("_days") == 7)
            .select("city", "day", "gmv", "mean_7d", "std_7d", z.alias("z"))
            .withColumn("anomaly", F.coalesce(F.abs("z") > F.lit(z_limit), F.lit(False))))


def delivered_rows(orders: DataFrame) -> DataFrame:
    """Delivered rows with a restaurant and an order time."""
    return orders.where(delivered() & F.col("restaurant_id").isNotNull()
                        & F.col("order_ts").isNotNull())


def day_over_day_gmv(orders: DataFrame) -> DataFrame:
    """Per restaurant and active day, order value against its previous active day."""
    daily = (delivered_rows(orders)
             .groupBy("restaurant_id", day_of("order_ts").alias("dt"))
             .agg(F.sum("order_value").cast("decimal(28,2)").alias("gmv")))
    by_day = Window.partitionBy("restaurant_id").orderBy("dt")
    return (daily.withColumn("prev_dt", F.lag("dt").over(by_day))
            .withColumn("prev_gmv", F.lag("gmv").over(by_day))
            .withColumn("gmv_change", (F.col("gmv") - F.col("prev_gmv")).cast("decimal(29,2)")))


def active_days(orders: DataFrame) -> DataFrame:
    """Distinct (restaurant_id, day) with at least one delivered order."""
    return delivered_rows(orders).select("restaurant_id", day_of("order_ts").alias("day")).distinct()


def active_streaks(days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active days per restaurant."""
    by_day = Window.partitionBy("restaurant_id").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(by_day)))
    return (islands.groupBy("restaurant_id", "_island")
            .agg(F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_island"))


def cohort_retention(days: DataFrame) -> DataFrame:
    """Weekly retention of restaurants by the Monday of their first active day."""
    def week(c):
        return F.date_trunc("week", c).cast("date")
    first = days.groupBy("restaurant_id").agg(week(F.min("day")).alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weekly = (days.select("restaurant_id", week(F.col("day")).alias("_week")).distinct()
              .join(first, "restaurant_id")
              .withColumn("week_offset",
                          (F.datediff("_week", "cohort_week") / F.lit(7)).cast("int")))
    active = weekly.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_restaurants"))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_restaurants",
                    (F.col("active_restaurants") / F.col("cohort_size")).alias("retention")))


def order_bursts(orders: DataFrame, quiet_mins: int = 30, key: str = "restaurant_id",
                 ts: str = "order_ts") -> DataFrame:
    """Split each key's orders into bursts separated by gaps longer than ``quiet_mins``.

    Two levels: orders are first cut into segments inside their (key, hour) bucket,
    then segments are stitched per key, where a key has at most a few segments per hour.
    """
    gap = F.expr(f"INTERVAL {int(quiet_mins)} MINUTES")
    hour = F.floor(F.unix_timestamp(F.col(ts)) / F.lit(3600)).alias("_hour")
    rows = orders.select(F.col(key), F.col(ts), hour)
    in_hour = Window.partitionBy(key, "_hour").orderBy(ts)
    starts = F.lag(ts).over(in_hour)
    flagged = rows.withColumn("_start", F.when(starts.isNull() | (F.col(ts) > starts + gap), 1).otherwise(0))
    running = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    segments = (flagged.withColumn("_seg", F.sum("_start").over(running))
                .groupBy(key, "_hour", "_seg")
                .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                     F.count(F.lit(1)).alias("_n")))
    by_key = Window.partitionBy(key).orderBy("_first")
    previous_end = F.lag("_last").over(by_key)
    opened = segments.withColumn(
        "_new", F.when(previous_end.isNull() | (F.col("_first") > previous_end + gap), 1).otherwise(0))
    numbered = opened.withColumn(
        "_burst", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(key, "_burst")
            .agg(F.min("_first").alias("burst_start"), F.max("_last").alias("burst_end"),
                 F.sum("_n").alias("orders"))
            .drop("_burst"))
