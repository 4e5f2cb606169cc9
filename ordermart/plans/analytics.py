"""Analytics jobs over the feed: latest-version profiles, distributions, rollups,
shares, lifetime totals and daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import delivered
from ordermart.operators import analytics as ops
from ordermart.operators import series
from ordermart.operators.metrics import city_day, restaurant_day
from ordermart.operators.versions import latest_versions
from ordermart.plans.audits import LATEST_VERSIONS_SQL
from ordermart.plans.common import (
    DAILY_RESTAURANT_METRICS_SQL,
    ENRICHED_ORDERS_SQL,
    daily_metrics,
    enriched,
    over_gold,
)
from ordermart.plans.layers import CITY_DAY_METRICS_SQL
from ordermart.session import cut_lineage
from ordermart.sources.feeds import load_feeds


def _latest(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Latest version of each order, carrying only ``columns`` (all when none given).

    The version is picked with an aggregate over a struct of the carried columns, which
    Spark cannot prune afterwards, so each job names the columns it reads.
    """
    orders = load_feeds(spark, tables_dir).orders
    if columns:
        orders = orders.select("order_id", "ingested_at", *columns)
    return latest_versions(orders)


def _over_latest(select_sql: str) -> str:
    return f"WITH latest AS ({LATEST_VERSIONS_SQL})\n{select_sql}"


def cancellation_rate_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each restaurant's orders ending cancelled or rejected."""
    return ops.cancellation_rate_by_restaurant(_latest(spark, tables_dir, "restaurant_id", "status"))


CANCELLATION_RATE_BY_RESTAURANT_SQL = _over_latest("""
SELECT restaurant_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
       (count(*) FILTER (WHERE status IN ('CANCELLED', 'REJECTED')))::DOUBLE / count(*) AS cancel_rate
FROM latest WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
""")


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed and delivered per city and hour of day."""
    return ops.hourly_order_profile(_latest(spark, tables_dir, "city", "order_ts", "status"))


HOURLY_ORDER_PROFILE_SQL = _over_latest("""
SELECT city, CAST(hour(order_ts) AS INTEGER) AS hour, count(*) AS orders,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered_orders
FROM latest WHERE order_ts IS NOT NULL GROUP BY city, hour(order_ts)
""")


def peak_hour_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour of day with the most delivered orders in each city."""
    return ops.peak_hour_per_city(ops.hourly_order_profile(_latest(spark, tables_dir, "city", "order_ts", "status")))


PEAK_HOUR_PER_CITY_SQL = _over_latest("""
, p AS (SELECT city, CAST(hour(order_ts) AS INTEGER) AS hour,
               count(*) FILTER (WHERE status = 'DELIVERED') AS delivered_orders
        FROM latest WHERE order_ts IS NOT NULL GROUP BY city, hour(order_ts))
SELECT city, hour AS peak_hour, delivered_orders FROM p
QUALIFY row_number() OVER (PARTITION BY city ORDER BY delivered_orders DESC, hour) = 1
""")


def status_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day, orders by latest status."""
    return ops.status_mix_by_day(_latest(spark, tables_dir, "order_ts", "status"))


STATUS_MIX_BY_DAY_SQL = _over_latest("""
SELECT CAST(order_ts AS DATE) AS dt,
  count(*) FILTER (WHERE status = 'DELIVERED') AS delivered,
  count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
  count(*) FILTER (WHERE status = 'PLACED') AS placed,
  count(*) FILTER (WHERE status = 'OUT_FOR_DELIVERY') AS out_for_delivery,
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN
                   ('DELIVERED','CANCELLED','REJECTED','PLACED','OUT_FOR_DELIVERY')) AS other_spelling,
  count(*) FILTER (WHERE status IS NULL) AS null_status,
  count(*) AS total
FROM latest GROUP BY CAST(order_ts AS DATE)
""")


def payment_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delivered orders by payment method in each city."""
    return ops.payment_mix_by_city(_latest(spark, tables_dir, "city", "status", "payment_method"))


PAYMENT_MIX_BY_CITY_SQL = _over_latest("""
, c AS (SELECT city, coalesce(upper(trim(payment_method)), 'UNKNOWN') AS payment, count(*) AS orders
        FROM latest WHERE status = 'DELIVERED' GROUP BY ALL)
SELECT city, payment, orders, orders / sum(orders) OVER (PARTITION BY city) AS share FROM c
""")


def notes_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often notes are left in each city and how long they are."""
    return ops.notes_length_profile(_latest(spark, tables_dir, "city", "notes"))


NOTES_LENGTH_PROFILE_SQL = _over_latest("""
SELECT city, count(*) AS orders,
  count(*) FILTER (WHERE notes IS NOT NULL
                   AND regexp_replace(notes, '^\\s+|\\s+$', '', 'g') <> '') AS with_notes,
  avg(length(notes)) AS avg_note_chars,
  CAST(max(length(notes)) AS INTEGER) AS max_note_chars,
  count(*) FILTER (WHERE length(notes) > 1000) AS long_notes
FROM latest GROUP BY city
""")


def gold_from_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily restaurant metrics over the latest version of each order."""
    feeds = load_feeds(spark, tables_dir)
    needed = feeds.orders.select("order_id", "ingested_at", "restaurant_id", "city", "order_ts",
                                 "delivered_ts", "status", "order_value", "late_delivery")
    return restaurant_day(enriched(feeds, latest_versions(needed)))


GOLD_FROM_LATEST_VERSIONS_SQL = DAILY_RESTAURANT_METRICS_SQL.replace(
    "FROM delivery_orders o", f"FROM ({LATEST_VERSIONS_SQL}) o")


def order_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered order values in buckets of 100."""
    return ops.order_value_histogram(load_feeds(spark, tables_dir).orders)


ORDER_VALUE_HISTOGRAM_SQL = """
SELECT CAST(floor(order_value / 100) * 100 AS BIGINT) AS bucket_start, count(*) AS orders,
       CAST(sum(order_value) AS DECIMAL(28,2)) AS gmv
FROM delivery_orders WHERE status = 'DELIVERED' AND order_value IS NOT NULL
GROUP BY 1
"""


def delivery_duration_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders by delivery-time band, with how many are flagged late."""
    return ops.delivery_duration_buckets(load_feeds(spark, tables_dir).orders)


DELIVERY_DURATION_BUCKETS_SQL = """
WITH d AS (SELECT date_diff('second', order_ts, delivered_ts) AS s, late_delivery
           FROM delivery_orders WHERE status = 'DELIVERED')
SELECT CASE WHEN s IS NULL THEN 'missing' WHEN s < 0 THEN 'negative' WHEN s >= 7200 THEN '120+'
            ELSE CAST(floor(s / 600) * 10 AS BIGINT)::VARCHAR || '-'
                 || CAST(floor(s / 600) * 10 + 10 AS BIGINT)::VARCHAR END AS bucket,
       count(*) AS orders, count(*) FILTER (WHERE late_delivery = 1) AS late_flagged
FROM d GROUP BY 1
"""


def flag_vs_threshold_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the source's late flag against the 30-minute rule."""
    return ops.flag_vs_threshold(load_feeds(spark, tables_dir).orders)


FLAG_VS_THRESHOLD_DISAGREEMENT_SQL = """
WITH d AS (SELECT city, coalesce(late_delivery = 1, false) AS f,
                  date_diff('second', order_ts, delivered_ts) > 1800 AS o
           FROM delivery_orders WHERE status = 'DELIVERED'
             AND order_ts IS NOT NULL AND delivered_ts IS NOT NULL)
SELECT city, count(*) AS deliveries, count(*) FILTER (WHERE f) AS flag_late,
       count(*) FILTER (WHERE o) AS over_30, count(*) FILTER (WHERE f AND o) AS both,
       count(*) FILTER (WHERE f AND NOT o) AS flag_only,
       count(*) FILTER (WHERE o AND NOT f) AS threshold_only
FROM d GROUP BY city
"""


def delivery_time_percentiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of delivery minutes per city."""
    return ops.delivery_time_percentiles_by_city(load_feeds(spark, tables_dir).orders)


DELIVERY_TIME_PERCENTILES_BY_CITY_SQL = """
WITH v AS (SELECT city, date_diff('second', order_ts, delivered_ts) / 60.0 AS m
           FROM delivery_orders WHERE status = 'DELIVERED'
             AND order_ts IS NOT NULL AND delivered_ts IS NOT NULL)
SELECT city, count(*) AS deliveries,
       quantile_disc(m, 0.5)::DOUBLE AS p50, quantile_disc(m, 0.9)::DOUBLE AS p90,
       quantile_disc(m, 0.99)::DOUBLE AS p99
FROM v GROUP BY city
"""


def median_order_value_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median value of delivered orders per cuisine."""
    rows = enriched(load_feeds(spark, tables_dir)).where(delivered())
    return ops.median_by(rows, "cuisine", F.col("order_value"), "orders", "median_value")


MEDIAN_ORDER_VALUE_BY_CUISINE_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL})
SELECT cuisine, count(*) AS orders, quantile_cont(order_value::DOUBLE, 0.5) AS median_value
FROM e WHERE status = 'DELIVERED' AND order_value IS NOT NULL GROUP BY cuisine
"""


def restaurant_lifetime_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period totals per restaurant."""
    return ops.restaurant_lifetime_metrics(load_feeds(spark, tables_dir).orders)


RESTAURANT_LIFETIME_METRICS_SQL = """
SELECT restaurant_id, min(CAST(order_ts AS DATE)) AS first_dt, max(CAST(order_ts AS DATE)) AS last_dt,
       count(DISTINCT CAST(order_ts AS DATE)) AS active_days, count(*) AS orders,
       CAST(sum(order_value) AS DECIMAL(28,2)) AS gmv,
       sum(date_diff('second', order_ts, delivered_ts))::DOUBLE
         / NULLIF(count(date_diff('second', order_ts, delivered_ts)) * 60, 0)::DOUBLE AS avg_delivery_mins,
       count(*) FILTER (WHERE late_delivery = 1) AS late_orders
FROM delivery_orders WHERE status = 'DELIVERED' AND restaurant_id IS NOT NULL
GROUP BY restaurant_id
"""


def gmv_rollup_city_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value and orders by city and cuisine with subtotals and a total."""
    return ops.gmv_rollup_city_cuisine(daily_metrics(spark, tables_dir))


GMV_ROLLUP_CITY_CUISINE_SQL = over_gold("""
SELECT CASE grouping(city, cuisine) WHEN 0 THEN 'city_cuisine' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, cuisine, sum(gmv) AS gmv, CAST(sum(orders_delivered) AS BIGINT) AS orders
FROM gold GROUP BY ROLLUP (city, cuisine)
""")


def _shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.restaurant_gmv_share_in_city(daily_metrics(spark, tables_dir))


def restaurant_gmv_share_in_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's share of its city's order value and its rank there."""
    return _shares(spark, tables_dir)


_SHARES_SQL = over_gold("""
, s AS (SELECT city, restaurant_id, CAST(coalesce(sum(gmv), 0) AS DECIMAL(38,2)) AS gmv
        FROM gold WHERE restaurant_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT city, restaurant_id, gmv,
       CASE WHEN sum(gmv) OVER (PARTITION BY city) <> 0
            THEN gmv::DOUBLE / (sum(gmv) OVER (PARTITION BY city))::DOUBLE END AS share,
       CAST(rank() OVER (PARTITION BY city ORDER BY gmv DESC) AS INTEGER) AS rank_in_city
FROM s
""")
RESTAURANT_GMV_SHARE_IN_CITY_SQL = _SHARES_SQL


def city_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants, top share and Herfindahl index of each city's order value."""
    return ops.city_concentration(_shares(spark, tables_dir))


CITY_CONCENTRATION_SQL = f"""
WITH sh AS ({_SHARES_SQL})
SELECT city, count(*) AS restaurants, max(share) AS top_share, sum(share * share) AS hhi
FROM sh GROUP BY city
"""


def late_rate_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate per restaurant shrunk toward the overall rate (20 prior orders)."""
    gold = cut_lineage(daily_metrics(spark, tables_dir).select("restaurant_id", "orders_delivered", "late_count"))
    overall = ops.overall_late_rate(gold).first()["r"]
    return ops.late_rate_smoothed(gold, overall if overall is not None else 0.0)


LATE_RATE_SMOOTHED_SQL = over_gold("""
, r AS (SELECT sum(late_count)::DOUBLE / sum(orders_delivered) AS r FROM gold),
p AS (SELECT restaurant_id, CAST(sum(orders_delivered) AS BIGINT) AS delivered,
             CAST(sum(late_count) AS BIGINT) AS late
      FROM gold WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id)
SELECT restaurant_id, delivered, late, late::DOUBLE / delivered AS raw_rate,
       (late + 20 * r.r) / (delivered + 20) AS smoothed_rate
FROM p, r
""")


def weighted_vs_unweighted_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the weighted late rate, the mean of daily rates, and their gap."""
    return ops.weighted_vs_unweighted_late_rate(daily_metrics(spark, tables_dir))


WEIGHTED_VS_UNWEIGHTED_LATE_RATE_SQL = over_gold("""
SELECT city, sum(late_count)::DOUBLE / sum(orders_delivered) AS weighted,
       avg(late_rate) AS unweighted,
       avg(late_rate) - sum(late_count)::DOUBLE / sum(orders_delivered) AS gap
FROM gold GROUP BY city
""")


# Daily series -------------------------------------------------------------------

def _filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = cut_lineage(city_day(enriched(load_feeds(spark, tables_dir))))
    bounds = days.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if bounds["lo"] is None:
        first = last = dt.date(1970, 1, 1)
        days = days.where(F.lit(False))
    else:
        first, last = bounds["lo"], bounds["hi"]
    return series.filled_city_series(days, first, last)


def city_daily_gmv_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily delivered orders and value for every city."""
    return _filled(spark, tables_dir)


_FILLED_SQL = f"""
WITH cd AS ({CITY_DAY_METRICS_SQL}),
b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM cd),
g AS (SELECT c.city, CAST(d.day AS DATE) AS day
      FROM (SELECT DISTINCT city FROM cd WHERE city IS NOT NULL) c,
           b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) d(day))
SELECT g.city, g.day, CAST(coalesce(cd.total_orders, 0) AS BIGINT) AS delivered_orders,
       CAST(coalesce(cd.total_gmv, 0) AS DECIMAL(28,2)) AS gmv
FROM g LEFT JOIN cd ON cd.city = g.city AND cd.dt = g.day
"""
CITY_DAILY_GMV_FILLED_SQL = _FILLED_SQL


def city_gmv_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day delivered orders and value per city and day."""
    return series.rolling_7d(_filled(spark, tables_dir))


CITY_GMV_ROLLING_7D_SQL = f"""
WITH f AS ({_FILLED_SQL})
SELECT city, day,
  CAST(sum(delivered_orders) OVER w AS BIGINT) AS orders_7d,
  CAST(sum(gmv) OVER w AS DECIMAL(38,2)) AS gmv_7d,
  CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM f WINDOW w AS (PARTITION BY city ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def gmv_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City days whose order value deviates strongly from the previous week."""
    return series.anomaly_days(_filled(spark, tables_dir))


GMV_ANOMALY_DAYS_SQL = f"""
WITH f AS ({_FILLED_SQL}),
s AS (SELECT city, day, gmv, count(*) OVER w AS n, avg(gmv::DOUBLE) OVER w AS mean_7d,
             stddev_pop(gmv::DOUBLE) OVER w AS std_7d
      FROM f WINDOW w AS (PARTITION BY city ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT city, day, gmv, mean_7d, std_7d,
       CASE WHEN std_7d <> 0 THEN (gmv::DOUBLE - mean_7d) / std_7d END AS z,
       coalesce(abs(CASE WHEN std_7d <> 0 THEN (gmv::DOUBLE - mean_7d) / std_7d END) > 3, false) AS anomaly
FROM s WHERE n = 7
"""


def restaurant_day_over_day_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value per restaurant and active day against its previous active day."""
    return series.day_over_day_gmv(load_feeds(spark, tables_dir).orders)


RESTAURANT_DAY_OVER_DAY_GMV_SQL = """
WITH d AS (SELECT restaurant_id, CAST(order_ts AS DATE) AS dt,
                  CAST(sum(order_value) AS DECIMAL(28,2)) AS gmv
           FROM delivery_orders WHERE status = 'DELIVERED' AND restaurant_id IS NOT NULL
             AND order_ts IS NOT NULL GROUP BY ALL)
SELECT restaurant_id, dt, gmv, lag(dt) OVER w AS prev_dt, lag(gmv) OVER w AS prev_gmv,
       CAST(gmv - lag(gmv) OVER w AS DECIMAL(29,2)) AS gmv_change
FROM d WINDOW w AS (PARTITION BY restaurant_id ORDER BY dt)
"""


def restaurant_active_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive active days per restaurant."""
    return series.active_streaks(series.active_days(load_feeds(spark, tables_dir).orders))


_ACTIVE_DAYS_SQL = """
SELECT DISTINCT restaurant_id, CAST(order_ts AS DATE) AS day FROM delivery_orders
WHERE status = 'DELIVERED' AND restaurant_id IS NOT NULL AND order_ts IS NOT NULL
"""

RESTAURANT_ACTIVE_STREAKS_SQL = f"""
WITH d AS ({_ACTIVE_DAYS_SQL}),
i AS (SELECT restaurant_id, day,
             day - CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY day) AS INTEGER) AS g
      FROM d)
SELECT restaurant_id, min(day) AS streak_start, max(day) AS streak_end,
       CAST(count(*) AS INTEGER) AS days
FROM i GROUP BY restaurant_id, g
"""


def restaurant_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of restaurants by the week of their first delivered order."""
    return series.cohort_retention(series.active_days(load_feeds(spark, tables_dir).orders))


RESTAURANT_COHORT_RETENTION_SQL = f"""
WITH d AS ({_ACTIVE_DAYS_SQL}),
f AS (SELECT restaurant_id, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week
      FROM d GROUP BY restaurant_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week),
w AS (SELECT DISTINCT d.restaurant_id, f.cohort_week,
             CAST(date_diff('day', f.cohort_week, CAST(date_trunc('week', d.day) AS DATE)) / 7 AS INTEGER)
               AS week_offset
      FROM d JOIN f USING (restaurant_id))
SELECT w.cohort_week, w.week_offset, s.cohort_size, count(*) AS active_restaurants,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM w JOIN s USING (cohort_week) GROUP BY w.cohort_week, w.week_offset, s.cohort_size
"""


def restaurant_order_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of delivered orders per restaurant, split by quiet gaps over 30 minutes."""
    latest = _latest(spark, tables_dir, "restaurant_id", "order_ts", "status")
    return series.order_bursts(series.delivered_rows(latest))


RESTAURANT_ORDER_BURSTS_SQL = _over_latest("""
, o AS (SELECT restaurant_id, order_ts FROM latest WHERE status = 'DELIVERED'
        AND restaurant_id IS NOT NULL AND order_ts IS NOT NULL),
f AS (SELECT restaurant_id, order_ts,
             CASE WHEN lag(order_ts) OVER w IS NULL
                    OR order_ts > lag(order_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM o WINDOW w AS (PARTITION BY restaurant_id ORDER BY order_ts)),
b AS (SELECT restaurant_id, order_ts,
             sum(s) OVER (PARTITION BY restaurant_id ORDER BY order_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM f)
SELECT restaurant_id, min(order_ts) AS burst_start, max(order_ts) AS burst_end, count(*) AS orders
FROM b GROUP BY restaurant_id, burst
""")




def restaurant_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly deliveries per restaurant slower than 45 minutes, for account reviews."""
    return ops.restaurant_sla_breaches(load_feeds(spark, tables_dir).orders)


RESTAURANT_SLA_BREACHES_SQL = """
SELECT restaurant_id, CAST(date_trunc('week', order_ts) AS DATE) AS week, count(*) AS deliveries,
       count(*) FILTER (WHERE date_diff('second', order_ts, delivered_ts) > 2700) AS breaches,
       (count(*) FILTER (WHERE date_diff('second', order_ts, delivered_ts) > 2700))::DOUBLE / count(*)
         AS breach_share
FROM delivery_orders
WHERE status = 'DELIVERED' AND restaurant_id IS NOT NULL
  AND order_ts IS NOT NULL AND delivered_ts IS NOT NULL
GROUP BY 1, 2
"""


def late_rate_by_hour_and_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share of deliveries per city and hour of day, to plan courier capacity."""
    return ops.late_rate_by_hour_and_city(load_feeds(spark, tables_dir).orders)


LATE_RATE_BY_HOUR_AND_CITY_SQL = """
SELECT city, CAST(hour(order_ts) AS INTEGER) AS hour, count(*) AS delivered_orders,
       count(*) FILTER (WHERE late_delivery = 1) AS late_orders,
       (count(*) FILTER (WHERE late_delivery = 1))::DOUBLE / count(*) AS late_rate
FROM delivery_orders WHERE status = 'DELIVERED' AND order_ts IS NOT NULL
GROUP BY 1, 2
"""
