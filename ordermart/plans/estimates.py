"""Approximate and sampled answers: distinct restaurants, delivery-time quantiles,
heavy-hitter restaurants and sampled mean order values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import delivered
from ordermart.operators import sketches
from ordermart.sources.feeds import load_feeds


def approx_distinct_restaurants_by_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate active restaurants per order day and city (HyperLogLog++, 1% rsd).

    Enrichment does not change which restaurant ids a (day, city) group holds, so the
    estimate runs on the feed directly and skips the join."""
    return sketches.approx_distinct_restaurants(load_feeds(spark, tables_dir).orders)


def approx_delivery_time_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per city."""
    return sketches.approx_delivery_quantiles(load_feeds(spark, tables_dir).orders)


def approx_top_restaurants_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants with the most delivered orders, found with bounded memory per task."""
    orders = load_feeds(spark, tables_dir).orders
    return sketches.heavy_hitters(orders.where(delivered() & F.col("restaurant_id").isNotNull()))


def sampled_order_value_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delivered order value per city estimated from a 2% Bernoulli sample."""
    return sketches.sampled_mean_value(load_feeds(spark, tables_dir).orders)
