"""The ten reports over the daily restaurant metrics.

``metrics`` names the stored table of daily metrics, by its path or its name in the catalog;
a report then reads only that. Without it the metrics are built lazily from the feed folder
inside the report's plan, so filters and column pruning reach the scans of the raw feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import reports as ops
from ordermart.plans.common import daily_metrics, over_gold
from ordermart.plans.storage import read_by_day, write_by_day
from ordermart.session import output_dir


def _metrics(spark: SparkSession, tables_dir: str | None, stored: str | None) -> DataFrame:
    if stored is None:
        return daily_metrics(spark, tables_dir)
    return read_by_day(spark, stored, schemas.GOLD) if "/" in stored else spark.table(stored)


def latest_metrics(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """Basic data check: the ten daily-metrics rows of the most recent days."""
    return ops.latest_metrics(_metrics(spark, tables_dir, metrics))


LATEST_METRICS_SQL = over_gold("""
SELECT dt, restaurant_name AS name, city, gmv, late_rate FROM gold
ORDER BY dt DESC NULLS LAST, restaurant_id NULLS LAST, city NULLS LAST,
         restaurant_name NULLS LAST, cuisine NULLS LAST
LIMIT 10
""")


def city_gmv_trend(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """Order value and delivered orders per day and city."""
    return ops.city_gmv_trend(_metrics(spark, tables_dir, metrics))


CITY_GMV_TREND_SQL = over_gold("""
SELECT dt, city, sum(gmv) AS total_gmv, CAST(sum(orders_delivered) AS BIGINT) AS total_orders
FROM gold GROUP BY dt, city
ORDER BY dt NULLS LAST, total_gmv DESC NULLS LAST
""")


def top_restaurants_per_day(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """The five best daily rows by order value on each day, ties kept."""
    return ops.top_restaurants_per_day(_metrics(spark, tables_dir, metrics))


TOP_RESTAURANTS_PER_DAY_SQL = over_gold("""
SELECT * FROM (
  SELECT dt, restaurant_name AS name, city, gmv,
         CAST(rank() OVER (PARTITION BY dt ORDER BY gmv DESC NULLS LAST) AS INTEGER) AS rank
  FROM gold) t
WHERE rank <= 5
ORDER BY dt NULLS LAST, rank
""")


def cuisine_lateness(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """Late deliveries by cuisine with the order-weighted late share in percent."""
    return ops.cuisine_lateness(_metrics(spark, tables_dir, metrics))


CUISINE_LATENESS_SQL = over_gold("""
SELECT cuisine, CAST(sum(late_count) AS BIGINT) AS total_late_orders,
       CAST(sum(orders_delivered) AS BIGINT) AS total_delivered,
       ((sum(late_count) * 20000 + sum(orders_delivered)) // (2 * sum(orders_delivered)))::DOUBLE
         / 100 AS late_rate_pct
FROM gold GROUP BY cuisine
ORDER BY late_rate_pct DESC NULLS LAST
""")


def city_dashboard(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """City performance dashboard."""
    return ops.city_dashboard(_metrics(spark, tables_dir, metrics))


CITY_DASHBOARD_SQL = over_gold("""
SELECT city, count(DISTINCT restaurant_id) AS active_restaurants,
       CAST(sum(orders_delivered) AS BIGINT) AS total_orders,
       CAST(round(sum(gmv), 2) AS DECIMAL(38,2)) AS total_revenue,
       round(CAST(avg(avg_delivery_mins) AS DECIMAL(38,12)), 1)::DOUBLE AS avg_delivery_time,
       round(CAST(avg(late_rate) * 100 AS DECIMAL(38,12)), 1)::DOUBLE AS avg_late_rate_pct
FROM gold GROUP BY city
ORDER BY total_revenue DESC NULLS LAST
""")


def daily_summary(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """Daily performance summary, most recent day first."""
    return ops.daily_summary(_metrics(spark, tables_dir, metrics))


DAILY_SUMMARY_SQL = over_gold("""
SELECT dt, count(DISTINCT restaurant_id) AS restaurants_active,
       CAST(sum(orders_delivered) AS BIGINT) AS total_orders,
       CAST(round(sum(gmv), 2) AS DECIMAL(38,2)) AS total_revenue,
       round(CAST(avg(avg_delivery_mins) AS DECIMAL(38,12)), 1)::DOUBLE AS avg_delivery_minutes,
       round(CAST(avg(late_rate) * 100 AS DECIMAL(38,12)), 1)::DOUBLE AS avg_late_rate_pct
FROM gold GROUP BY dt
ORDER BY dt DESC NULLS LAST
""")


def gmv_by_city(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """Total order value per city."""
    return ops.gmv_by_city(_metrics(spark, tables_dir, metrics))


GMV_BY_CITY_SQL = over_gold("""
SELECT city, sum(gmv) AS total_gmv FROM gold GROUP BY city
ORDER BY total_gmv DESC NULLS LAST
""")


def top_restaurants(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """The ten restaurant names with the highest total order value."""
    return ops.top_restaurants(_metrics(spark, tables_dir, metrics))


TOP_RESTAURANTS_SQL = over_gold("""
SELECT restaurant_name AS name, sum(gmv) AS total_gmv FROM gold
GROUP BY restaurant_name
ORDER BY total_gmv DESC NULLS LAST, name NULLS LAST
LIMIT 10
""")


def cuisine_mean_late_rate(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """Unweighted mean of daily late rates per cuisine."""
    return ops.cuisine_mean_late_rate(_metrics(spark, tables_dir, metrics))


CUISINE_MEAN_LATE_RATE_SQL = over_gold("""
SELECT cuisine, avg(late_rate) AS avg_late_rate FROM gold GROUP BY cuisine
""")


def daily_orders(spark: SparkSession, tables_dir: str | None, metrics: str | None = None) -> DataFrame:
    """Delivered order volume per order day."""
    return ops.daily_orders(_metrics(spark, tables_dir, metrics))


DAILY_ORDERS_SQL = over_gold("""
SELECT dt, CAST(sum(orders_delivered) AS BIGINT) AS total_orders FROM gold GROUP BY dt
""")


REPORTS = (latest_metrics, city_gmv_trend, top_restaurants_per_day, cuisine_lateness, city_dashboard,
           daily_summary, gmv_by_city, top_restaurants, cuisine_mean_late_rate, daily_orders)

# Columns of all reports together: type, and the names it has in the reports.
_SHARED = {
    "dt": ("date", "dt"), "name": ("string", "name"), "cuisine": ("string", "cuisine"), "city": ("string", "city"),
    "rank": ("int", "rank"), "restaurants": ("bigint", "active_restaurants", "restaurants_active"),
    "orders": ("bigint", "total_orders", "total_delivered"), "late_orders": ("bigint", "total_late_orders"),
    "gmv": ("decimal(38,2)", "gmv", "total_gmv", "total_revenue"),
    "delivery_mins": ("double", "avg_delivery_time", "avg_delivery_minutes"),
    "late_rate": ("double", "late_rate", "late_rate_pct", "avg_late_rate", "avg_late_rate_pct"),
}


def all_reports(spark: SparkSession, metrics: str) -> DataFrame:
    """The rows of all ten reports over the stored table ``metrics`` (a path or catalog name).

    ``report`` names the report. Figures keep the unit they have in it; columns that a report
    lacks are NULL.
    """
    def shared(report) -> DataFrame:
        rows = report(spark, None, metrics)
        columns = {name: next((F.col(c) for c in names if c in rows.columns), F.lit(None)).cast(kind)
                   for name, (kind, *names) in _SHARED.items()}
        return rows.select(F.lit(report.__name__).alias("report"), *(c.alias(n) for n, c in columns.items()))

    return reduce(DataFrame.unionByName, map(shared, REPORTS))


def reports_from_stored_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the daily metrics once, then answer all ten reports from the stored table alone.

    No job of the command line, where each report takes a stored table by itself.
    """
    path = output_dir(spark, "gold")
    write_by_day(daily_metrics(spark, feeds_dir), path, replace="table", rebalance=True)
    return all_reports(spark, path)


REPORTS_FROM_STORED_TABLE_SQL = f"""
WITH none AS (SELECT NULL::DATE AS dt, NULL::VARCHAR AS name, NULL::VARCHAR AS cuisine, NULL::VARCHAR AS city,
                     NULL::INTEGER AS rank, NULL::BIGINT AS restaurants, NULL::BIGINT AS orders, NULL::BIGINT AS late_orders,
                     NULL::DECIMAL(38,2) AS gmv, NULL::DOUBLE AS delivery_mins, NULL::DOUBLE AS late_rate)
SELECT NULL::VARCHAR AS report, * FROM none WHERE false
UNION ALL BY NAME SELECT 'latest_metrics' AS report, * FROM ({LATEST_METRICS_SQL})
UNION ALL BY NAME SELECT 'city_gmv_trend' AS report, dt, city, total_gmv AS gmv, total_orders AS orders FROM ({CITY_GMV_TREND_SQL})
UNION ALL BY NAME SELECT 'top_restaurants_per_day' AS report, * FROM ({TOP_RESTAURANTS_PER_DAY_SQL})
UNION ALL BY NAME SELECT 'cuisine_lateness' AS report, cuisine, total_late_orders AS late_orders, total_delivered AS orders,
                         late_rate_pct AS late_rate FROM ({CUISINE_LATENESS_SQL})
UNION ALL BY NAME SELECT 'city_dashboard' AS report, city, active_restaurants AS restaurants, total_orders AS orders,
                         total_revenue AS gmv, avg_delivery_time AS delivery_mins, avg_late_rate_pct AS late_rate
                  FROM ({CITY_DASHBOARD_SQL})
UNION ALL BY NAME SELECT 'daily_summary' AS report, dt, restaurants_active AS restaurants, total_orders AS orders,
                         total_revenue AS gmv, avg_delivery_minutes AS delivery_mins, avg_late_rate_pct AS late_rate
                  FROM ({DAILY_SUMMARY_SQL})
UNION ALL BY NAME SELECT 'gmv_by_city' AS report, city, total_gmv AS gmv FROM ({GMV_BY_CITY_SQL})
UNION ALL BY NAME SELECT 'top_restaurants' AS report, name, total_gmv AS gmv FROM ({TOP_RESTAURANTS_SQL})
UNION ALL BY NAME SELECT 'cuisine_mean_late_rate' AS report, cuisine, avg_late_rate AS late_rate FROM ({CUISINE_MEAN_LATE_RATE_SQL})
UNION ALL BY NAME SELECT 'daily_orders' AS report, dt, total_orders AS orders FROM ({DAILY_ORDERS_SQL})
"""
