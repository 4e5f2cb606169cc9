"""Jobs that make figures trustworthy: clean tables, drift between drops, causes of a moved late
rate, and estimates for order days that are still incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import delivered
from ordermart.operators import cleaning, drift, nowcast
from ordermart.operators.versions import latest_versions
from ordermart.plans.audits import LATEST_VERSIONS_SQL
from ordermart.plans.common import enrich_at_scale
from ordermart.plans.refresh import build_gold
from ordermart.plans.sizing import broadcast_if_small
from ordermart.plans.storage import read_by_day, write_by_day
from ordermart.session import cut_lineage, output_dir
from ordermart.sources.feeds import load_feeds


def clean_refresh(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Enriched orders with each order once and texts cleaned, and their daily metrics.

    Both tables, ``orders`` and ``metrics`` under ``path``, are replaced whole. Returns the
    orders. Without a path they go to a new folder.
    """
    feeds = load_feeds(spark, tables_dir)
    restaurants = cleaning.one_row_per_restaurant(feeds.restaurants)
    # The first pass, for the spellings, reads and shuffles few columns.
    places = latest_versions(feeds.orders.select("order_id", "ingested_at", "order_ts", "restaurant_id", "city"))
    spellings = cut_lineage(cleaning.usual_spellings(enrich_at_scale(places, restaurants)[0]))
    enriched = enrich_at_scale(latest_versions(feeds.orders), restaurants)[0]
    path = path or output_dir(spark, "clean")
    write_by_day(cleaning.clean_texts(enriched, broadcast_if_small(spellings)), f"{path}/orders", rebalance=True)
    orders = read_by_day(spark, f"{path}/orders", schemas.SILVER)
    build_gold(orders, f"{path}/metrics")
    return orders


CLEAN_REFRESH_SQL = f"""
WITH r AS (SELECT restaurant_id, name, cuisine FROM restaurants
           QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY name NULLS LAST, cuisine NULLS LAST) = 1),
o AS (SELECT l.* REPLACE (trim(l.city) AS city, upper(trim(status)) AS status,
                          upper(trim(payment_method)) AS payment_method),
             CAST(order_ts AS DATE) AS dt, trim(r.name) AS restaurant_name, trim(r.cuisine) AS cuisine
      FROM ({LATEST_VERSIONS_SQL}) l LEFT JOIN r ON l.restaurant_id = r.restaurant_id),
cities AS (SELECT lower(city) AS folded, city AS spelling FROM o GROUP BY city
           QUALIFY row_number() OVER (PARTITION BY lower(city) ORDER BY count(*) DESC, city) = 1),
cuisines AS (SELECT lower(cuisine) AS folded, cuisine AS spelling FROM o GROUP BY cuisine
             QUALIFY row_number() OVER (PARTITION BY lower(cuisine) ORDER BY count(*) DESC, cuisine) = 1)
SELECT o.* REPLACE (cities.spelling AS city, cuisines.spelling AS cuisine)
FROM o LEFT JOIN cities ON lower(o.city) = cities.folded LEFT JOIN cuisines ON lower(o.cuisine) = cuisines.folded
"""


def drop_drift(spark: SparkSession, tables_dir: str, monitoring: str | None = None) -> DataFrame:
    """How far the values of each drop depart from the seven drops before it; added to the
    table at ``monitoring``, where a drop that is run again replaces its own rows.

    Returns the whole table. Without a path it is a new one.
    """
    found = drift.drop_drift(load_feeds(spark, tables_dir).orders)
    path = monitoring or output_dir(spark, "drop_drift")
    write_by_day(found, path, replace="days", rebalance=True, day="drop_date")
    return read_by_day(spark, path, found.schema)


DROP_DRIFT_SQL = """
WITH o AS (SELECT *, CAST(strptime(batch_dt, '%d-%m-%Y') AS DATE) AS day,
                  date_diff('second', order_ts, delivered_ts) AS seconds FROM delivery_orders),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS number FROM o GROUP BY day),
rows AS (SELECT d.day, b.day = d.day AS own, o.* EXCLUDE (day) FROM days d
         JOIN days b ON b.number BETWEEN d.number - 7 AND d.number JOIN o ON o.day = b.day WHERE d.number > 1),
sizes AS (SELECT day, count(*) FILTER (own) AS drop_rows, count(*) FILTER (NOT own) AS baseline_rows
          FROM rows GROUP BY day),
texts AS (SELECT day, own, unnest(['city', 'status', 'payment_method', 'late_delivery']) AS column_name,
                 unnest([city, status, payment_method, CAST(late_delivery AS VARCHAR)]) AS v FROM rows),
shares AS (SELECT day, column_name, abs(count(*) FILTER (own) / any_value(drop_rows)
                                        - count(*) FILTER (NOT own) / any_value(baseline_rows)) AS gap
           FROM texts JOIN sizes USING (day) GROUP BY day, column_name, v),
numbers AS (SELECT day, own, unnest(['order_value', 'delivery_mins']) AS column_name,
                   unnest([CAST(order_value AS DOUBLE), CAST(seconds AS DOUBLE)]) AS v FROM rows),
reached AS (SELECT day, column_name, v,
                   count(v) FILTER (own) OVER upto / nullif(count(v) FILTER (own) OVER whole, 0)
                   - count(v) FILTER (NOT own) OVER upto / nullif(count(v) FILTER (NOT own) OVER whole, 0) AS gap
            FROM numbers WINDOW whole AS (PARTITION BY day, column_name),
                                upto AS (PARTITION BY day, column_name ORDER BY v NULLS LAST)),
drifts AS (SELECT day, column_name, sum(gap) / 2 AS drift FROM shares GROUP BY day, column_name
           UNION ALL SELECT day, column_name, max(abs(gap)) FROM reached GROUP BY day, column_name)
SELECT day AS drop_date, column_name, drop_rows, baseline_rows, drift FROM drifts JOIN sizes USING (day)
"""


def late_rate_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and week, how much of the late rate's move comes from slower restaurants and
    how much from orders shifting between restaurants."""
    orders = load_feeds(spark, tables_dir).orders.select(
        "order_id", "ingested_at", "city", "restaurant_id", "order_ts", "status", "late_delivery")
    return drift.late_rate_drivers(latest_versions(orders).where(delivered()))


LATE_RATE_DRIVERS_SQL = f"""
WITH o AS (SELECT coalesce(city, '<none>') AS c, CAST(date_trunc('week', order_ts) AS DATE) AS week,
                  coalesce(restaurant_id, -1) AS r, count(*) AS n, count(*) FILTER (late_delivery = 1) AS late
           FROM ({LATEST_VERSIONS_SQL}) WHERE status = 'DELIVERED' AND order_ts IS NOT NULL GROUP BY ALL),
weeks AS (SELECT c, week, sum(n) AS n, sum(late) AS late FROM o GROUP BY c, week),
pairs AS (SELECT a.c, a.week, a.n, a.late / a.n AS rate, b.n AS n0, b.late / b.n AS rate0
          FROM weeks a JOIN weeks b ON a.c = b.c AND b.week = a.week - 7),
members AS (SELECT DISTINCT p.*, o.r FROM pairs p JOIN o ON o.c = p.c AND o.week IN (p.week, p.week - 7)),
shares AS (SELECT m.*, coalesce(a.n, 0) / m.n AS s, coalesce(b.n, 0) / m.n0 AS s0,
                  coalesce(a.late / a.n, b.late / b.n) AS q, coalesce(b.late / b.n, a.late / a.n) AS q0
           FROM members m LEFT JOIN o a ON a.c = m.c AND a.r = m.r AND a.week = m.week
                          LEFT JOIN o b ON b.c = m.c AND b.r = m.r AND b.week = m.week - 7)
SELECT nullif(c, '<none>') AS city, week, any_value(rate) AS late_rate, any_value(rate0) AS prev_late_rate,
       sum((s + s0) / 2 * (q - q0)) AS from_service, sum((q + q0) / 2 * (s - s0)) AS from_mix
FROM shares GROUP BY c, week
"""


def order_day_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evening, city and recent order day, the known deliveries and what to expect in the end.

    Reports start 21 days after the feed's first order day, when there are complete days to
    learn from, and end on its last.
    """
    orders = load_feeds(spark, tables_dir).orders
    first, last = orders.select(F.date_add(F.to_date(F.min("order_ts")), 21), F.to_date(F.max("order_ts"))).first()
    return nowcast.order_day_nowcast(orders, first, last)
