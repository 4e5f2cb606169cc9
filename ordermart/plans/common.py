"""Shared building blocks of the jobs that start from a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ordermart.operators.enrich import attach_restaurants_split, enrich_orders, with_day
from ordermart.operators.sketches import heavy_hitters
from ordermart.operators.metrics import restaurant_day
from ordermart.plans.sizing import DEFAULT_BROADCAST_BYTES, fits_broadcast
from ordermart.sources.feeds import FeedTables, load_feeds

# Share of all orders above which a restaurant's orders skip the shuffle join.
HOT_SHARE = 0.01


def hot_restaurants(orders: DataFrame, share: float = HOT_SHARE) -> list:
    """Restaurant ids holding at least ``share`` of the order rows, found with a
    bounded-memory heavy-hitter summary; at most 1 / ``share`` ids."""
    found = heavy_hitters(orders.where(F.col("restaurant_id").isNotNull()), share)
    return [r["restaurant_id"] for r in found.collect()]


def enrich_at_scale(orders: DataFrame, restaurants: DataFrame,
                    broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Enriched orders and whether the restaurant side was broadcast.

    The restaurant side is broadcast only after its size has been measured. Beyond the
    limit, hot restaurants are found with a heavy-hitter summary and their orders join
    a broadcast of only their (measured) rows, so the shuffle join sees no hot key.
    """
    lookup = restaurants.select("restaurant_id", "name", "cuisine")
    if fits_broadcast(lookup, broadcast_limit_bytes):
        return enrich_orders(orders, restaurants, broadcast=True), True
    hot = hot_restaurants(orders)
    if hot and not fits_broadcast(lookup.where(F.col("restaurant_id").isin(hot)),
                                  broadcast_limit_bytes):
        hot = []
    return attach_restaurants_split(with_day(orders), restaurants, hot), False


def enriched(feeds: FeedTables, orders: DataFrame | None = None,
             broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Enriched orders (lazy). ``orders`` defaults to the whole feed."""
    return enrich_at_scale(feeds.orders if orders is None else orders, feeds.restaurants,
                           broadcast_limit_bytes)[0]


def daily_metrics(spark: SparkSession, tables_dir: str,
                  late_after_mins: float | None = None) -> DataFrame:
    """Daily restaurant metrics of a feed folder, computed lazily without writing."""
    return restaurant_day(enriched(load_feeds(spark, tables_dir)),
                          late_after_mins=late_after_mins)


# Reference SQL shared by the checks of the jobs: the enriched orders and their daily
# metrics over the tables delivery_orders and restaurants.
ENRICHED_ORDERS_SQL = """
SELECT o.*, CAST(o.order_ts AS DATE) AS dt, r.name AS restaurant_name, r.cuisine
FROM delivery_orders o LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id
"""

DAILY_RESTAURANT_METRICS_SQL = f"""
WITH enriched AS ({ENRICHED_ORDERS_SQL})
SELECT dt, restaurant_id, restaurant_name, cuisine, city,
       count(*) AS orders_delivered,
       CAST(sum(order_value) AS DECIMAL(28,2)) AS gmv,
       sum(date_diff('second', order_ts, delivered_ts))::DOUBLE
         / NULLIF(count(date_diff('second', order_ts, delivered_ts)) * 60, 0)::DOUBLE
         AS avg_delivery_mins,
       count(*) FILTER (WHERE late_delivery = 1) AS late_count,
       (count(*) FILTER (WHERE late_delivery = 1))::DOUBLE / count(*) AS late_rate,
       CAST(round(sum(order_value), 2) AS DECIMAL(28,2)) AS gmv_rounded
FROM enriched
WHERE status = 'DELIVERED'
GROUP BY dt, restaurant_id, restaurant_name, cuisine, city
"""


def over_gold(select_sql: str) -> str:
    """Reference SQL of a report: ``select_sql`` over a ``gold`` view of the metrics."""
    return f"WITH gold AS ({DAILY_RESTAURANT_METRICS_SQL})\n{select_sql}"
