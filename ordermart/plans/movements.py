"""Jobs on how figures move: courier load, restated days, and reconciled order value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import movements as ops
from ordermart.plans.audits import LATEST_VERSIONS_SQL
from ordermart.plans.common import ENRICHED_ORDERS_SQL
from ordermart.sources.feeds import load_feeds


def peak_open_orders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most orders under way at one moment, per city and day, to plan couriers."""
    orders = load_feeds(spark, tables_dir).orders
    parts = 1 + orders.count() // ops.ORDERS_A_TASK
    return ops.peak_open_orders(ops.delivered_latest(orders, parts), parts)


PEAK_OPEN_ORDERS_BY_CITY_SQL = f"""
WITH o AS (SELECT city, order_ts AS opened, delivered_ts AS closed FROM ({LATEST_VERSIONS_SQL})
           WHERE status = 'DELIVERED' AND delivered_ts > order_ts),
midnights AS (SELECT DISTINCT city, unnest(generate_series(
                date_trunc('day', opened) + INTERVAL 1 DAY, closed, INTERVAL 1 DAY)) AS moment FROM o),
changes AS (SELECT city, opened AS moment, 1 AS change FROM o UNION ALL SELECT city, closed, -1 FROM o
            UNION ALL SELECT city, moment, 0 FROM midnights),
levels AS (SELECT city, moment, sum(sum(change)) OVER (PARTITION BY city ORDER BY moment) AS n
           FROM changes GROUP BY city, moment)
SELECT city, CAST(moment AS DATE) AS day, CAST(n AS BIGINT) AS peak_orders, moment AS peak_at FROM levels WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY city, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""


def city_day_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's arrivals changed the figures already known per order day and city."""
    return ops.day_restatements(load_feeds(spark, tables_dir).orders)


# This rebuilds what was known at the end of every day, and compares neighbouring days.
CITY_DAY_RESTATEMENTS_SQL = """
WITH days AS (SELECT CAST(ingested_at AS DATE) AS received_on, row_number() OVER (ORDER BY received_on) AS number
              FROM delivery_orders GROUP BY received_on),
known AS (SELECT d.number, o.* FROM days d JOIN delivery_orders o ON CAST(o.ingested_at AS DATE) <= d.received_on
          QUALIFY row_number() OVER (PARTITION BY d.number, o.order_id ORDER BY o.ingested_at DESC) = 1),
figures AS (SELECT number, CAST(order_ts AS DATE) AS dt, city, count(*) AS n, sum(coalesce(order_value, 0)) AS v
            FROM known WHERE status = 'DELIVERED' GROUP BY ALL),
grid AS (SELECT d.number, d.received_on, g.dt, g.city FROM days d, (SELECT DISTINCT dt, city FROM figures) g),
filled AS (SELECT g.*, coalesce(f.n, 0) AS n, coalesce(f.v, 0) AS v FROM grid g LEFT JOIN figures f
           ON g.number = f.number AND g.dt IS NOT DISTINCT FROM f.dt AND g.city IS NOT DISTINCT FROM f.city),
steps AS (SELECT *, lag(n, 1, 0) OVER w AS n0, lag(v, 1, 0) OVER w AS v0 FROM filled
          WINDOW w AS (PARTITION BY dt, city ORDER BY number))
SELECT received_on, dt, city, n - n0 AS orders_change, CAST(v - v0 AS DECIMAL(38,2)) AS gmv_change,
       n AS orders_after, CAST(v AS DECIMAL(38,2)) AS gmv_after
FROM steps WHERE n <> n0 OR v <> v0
"""


def gmv_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day, why the reported order value differs from that of the orders really delivered."""
    feeds = load_feeds(spark, tables_dir)
    return ops.gmv_reconciliation(feeds.orders, feeds.restaurants)


GMV_RECONCILIATION_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
totals AS (
  SELECT 1 AS t, CAST(order_ts AS DATE) AS dt, order_value AS v FROM ({ENRICHED_ORDERS_SQL}) WHERE status = 'DELIVERED'
  UNION ALL SELECT 2, CAST(order_ts AS DATE), order_value FROM delivery_orders WHERE status = 'DELIVERED'
  UNION ALL SELECT 3, CAST(order_ts AS DATE), order_value FROM (SELECT DISTINCT * FROM delivery_orders)
            WHERE status = 'DELIVERED'
  UNION ALL SELECT 4, CAST(order_ts AS DATE), order_value FROM latest WHERE status = 'DELIVERED'
  UNION ALL SELECT 5, CAST(order_ts AS DATE), order_value FROM latest WHERE upper(trim(status)) = 'DELIVERED'
  UNION ALL SELECT 0, CAST(order_ts AS DATE), 0 FROM delivery_orders),
days AS (SELECT dt, coalesce(sum(v) FILTER (t = 1), 0) AS a, coalesce(sum(v) FILTER (t = 2), 0) AS b,
                coalesce(sum(v) FILTER (t = 3), 0) AS c, coalesce(sum(v) FILTER (t = 4), 0) AS d,
                coalesce(sum(v) FILTER (t = 5), 0) AS e FROM totals GROUP BY dt)
SELECT dt, a AS reported_gmv, b - a AS key_fanout, c - b AS copies, d - c AS superseded, e - d AS spelling,
       e AS clean_gmv
FROM days
"""
