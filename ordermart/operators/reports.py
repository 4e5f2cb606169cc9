"""Reports over the daily restaurant metrics (the gold table).

Each report takes the daily-metrics rows and returns a small DataFrame. Weighted and
unweighted averages are both used on purpose: ``cuisine_lateness`` divides sums, while
the dashboards average daily rows equally. Rounding happens once, after aggregation,
half up. Sorts put NULLs last in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import half_up_ratio


def latest_metrics(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of the most recent order days, ties broken by the row's key."""
    return (gold.orderBy(F.desc_nulls_last("dt"), F.asc_nulls_last("restaurant_id"),
                         F.asc_nulls_last("city"), F.asc_nulls_last("restaurant_name"),
                         F.asc_nulls_last("cuisine"))
            .limit(k)
            .select("dt", F.col("restaurant_name").alias("name"), "city", "gmv", "late_rate"))


def city_gmv_trend(gold: DataFrame) -> DataFrame:
    """Order value and delivered orders per (dt, city), for a trend chart."""
    return (gold.groupBy("dt", "city")
            .agg(F.sum("gmv").alias("total_gmv"),
                 F.sum("orders_delivered").alias("total_orders"))
            .orderBy(F.asc_nulls_last("dt"), F.desc_nulls_last("total_gmv")))


def top_restaurants_per_day(gold: DataFrame, k: int = 5) -> DataFrame:
    """Rows ranked by order value within their day, every row with rank <= k (ties kept).

    The rank filter lets Spark keep only the top rows of each day in every task before
    the shuffle on ``dt``, so a day's partition never holds all of that day's rows.
    """
    by_day = Window.partitionBy("dt").orderBy(F.desc_nulls_last("gmv"))
    ranked = gold.select("dt", F.col("restaurant_name").alias("name"), "city", "gmv",
                         F.rank().over(by_day).alias("rank"))
    return (ranked.where(F.col("rank") <= k)
            .orderBy(F.asc_nulls_last("dt"), F.asc_nulls_last("rank")))


def cuisine_lateness(gold: DataFrame) -> DataFrame:
    """Late deliveries per cuisine with the order-weighted late share in percent."""
    sums = gold.groupBy("cuisine").agg(
        F.sum("late_count").alias("total_late_orders"),
        F.sum("orders_delivered").alias("total_delivered"))
    return (sums.withColumn("late_rate_pct",
                            half_up_ratio(F.col("total_late_orders"), F.col("total_delivered")))
            .orderBy(F.desc_nulls_last("late_rate_pct")))


def _dashboard(gold: DataFrame, key: str, names: dict[str, str]) -> DataFrame:
    return gold.groupBy(key).agg(
        F.count_distinct("restaurant_id").alias(names["active"]),
        F.sum("orders_delivered").alias("total_orders"),
        F.round(F.sum("gmv"), 2).cast("decimal(38,2)").alias("total_revenue"),
        F.round(F.avg("avg_delivery_mins"), 1).alias(names["delivery"]),
        F.round(F.avg("late_rate") * F.lit(100.0), 1).alias("avg_late_rate_pct"),
    )


def city_dashboard(gold: DataFrame) -> DataFrame:
    """Per city: active restaurants, orders, revenue, and unweighted means of the daily
    delivery time and late rate."""
    return (_dashboard(gold, "city", {"active": "active_restaurants",
                                      "delivery": "avg_delivery_time"})
            .orderBy(F.desc_nulls_last("total_revenue")))


def daily_summary(gold: DataFrame) -> DataFrame:
    """The dashboard's measures per order day, most recent first."""
    return (_dashboard(gold, "dt", {"active": "restaurants_active",
                                    "delivery": "avg_delivery_minutes"})
            .orderBy(F.desc_nulls_last("dt")))


def gmv_by_city(gold: DataFrame) -> DataFrame:
    """Total order value per city over all days."""
    return (gold.groupBy("city").agg(F.sum("gmv").alias("total_gmv"))
            .orderBy(F.desc_nulls_last("total_gmv")))


def top_restaurants(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` restaurant names with the most order value; same-named restaurants
    merge and unknown restaurants pool under a NULL name."""
    return (gold.groupBy(F.col("restaurant_name").alias("name"))
            .agg(F.sum("gmv").alias("total_gmv"))
            .orderBy(F.desc_nulls_last("total_gmv"), F.asc_nulls_last("name"))
            .limit(k))


def cuisine_mean_late_rate(gold: DataFrame) -> DataFrame:
    """Unweighted mean of the daily late rates per cuisine, as a fraction."""
    return gold.groupBy("cuisine").agg(F.avg("late_rate").alias("avg_late_rate"))


def daily_orders(gold: DataFrame) -> DataFrame:
    """Delivered orders per order day."""
    return gold.groupBy("dt").agg(F.sum("orders_delivered").alias("total_orders"))


def preview(gold: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order: a small, repeatable sample."""
    return (gold.orderBy(*[F.asc_nulls_last(c) for c in
                           ("dt", "restaurant_id", "restaurant_name", "cuisine", "city")])
            .limit(n))
