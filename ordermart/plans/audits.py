"""Feed audit jobs: latest versions, copies, late drops, unknown keys, spellings,
row validation with a clean and a quarantine table, and drop quality monitoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import audits as ops
from ordermart.operators.versions import latest_versions
from ordermart.plans.common import hot_restaurants
from ordermart.plans.sizing import DEFAULT_BROADCAST_BYTES, fits_broadcast
from ordermart.plans.storage import read_by_day, write_by_day
from ordermart.session import output_dir
from ordermart.sources.feeds import load_feeds

log = logging.getLogger(__name__)

# Reference SQL: the latest received version of each order.
LATEST_VERSIONS_SQL = """
SELECT * FROM delivery_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
"""


def orders_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest received version of each order, all columns unchanged."""
    return latest_versions(load_feeds(spark, tables_dir).orders)


ORDERS_LATEST_VERSION_SQL = LATEST_VERSIONS_SQL


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per daily drop."""
    return ops.exact_duplicates_by_drop(load_feeds(spark, tables_dir).orders)


EXACT_DUPLICATE_ROWS_SQL = """
WITH d AS (SELECT batch_dt, count(*) AS n FROM (SELECT DISTINCT * FROM delivery_orders) GROUP BY batch_dt),
     a AS (SELECT batch_dt, count(*) AS n FROM delivery_orders GROUP BY batch_dt)
SELECT a.batch_dt, CAST(strptime(a.batch_dt, '%d-%m-%Y') AS DATE) AS drop_date,
       a.n AS rows, d.n AS distinct_rows, a.n - d.n AS repeated_rows
FROM a JOIN d USING (batch_dt)
"""


def late_arrivals_by_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each drop that belong to order days older than the day before it."""
    return ops.late_arrivals_by_drop(load_feeds(spark, tables_dir).orders)


LATE_ARRIVALS_BY_DROP_SQL = """
WITH o AS (SELECT batch_dt, CAST(strptime(batch_dt, '%d-%m-%Y') AS DATE) AS drop_date,
                  CAST(order_ts AS DATE) AS order_day FROM delivery_orders)
SELECT batch_dt, drop_date, count(*) AS rows,
       count(*) FILTER (WHERE order_day IS NULL) AS undated_rows,
       count(*) FILTER (WHERE order_day < drop_date - INTERVAL 1 DAY) AS late_rows,
       CAST(max(date_diff('day', order_day, drop_date)) AS INTEGER) AS max_lag_days
FROM o GROUP BY batch_dt, drop_date
"""


def unknown_restaurant_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant ids used by orders but missing from the snapshot."""
    feeds = load_feeds(spark, tables_dir)
    return ops.unknown_restaurant_orders(feeds.orders, feeds.restaurants)


UNKNOWN_RESTAURANT_ORDERS_SQL = """
SELECT restaurant_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered_orders,
       CAST(sum(order_value) FILTER (WHERE status = 'DELIVERED') AS DECIMAL(28,2)) AS gmv
FROM delivery_orders
WHERE restaurant_id IS NOT NULL
  AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)
GROUP BY restaurant_id
"""


def restaurant_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot keys present more than once, and whether their copies agree."""
    return ops.restaurant_duplicate_keys(load_feeds(spark, tables_dir).restaurants)


RESTAURANT_DUPLICATE_KEYS_SQL = """
WITH c AS (SELECT restaurant_id, count(*) AS copies FROM restaurants GROUP BY restaurant_id),
     v AS (SELECT restaurant_id, count(*) AS versions
           FROM (SELECT DISTINCT * FROM restaurants) GROUP BY restaurant_id)
SELECT restaurant_id, copies, versions, versions > 1 AS conflicting
FROM c JOIN v USING (restaurant_id) WHERE copies > 1
"""


def join_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows against enriched rows: matched, unmatched and fan-out rows."""
    feeds = load_feeds(spark, tables_dir)
    return ops.join_fanout_audit(feeds.orders, feeds.restaurants)


JOIN_FANOUT_AUDIT_SQL = """
WITH k AS (SELECT restaurant_id, count(*) AS k FROM restaurants GROUP BY restaurant_id),
     e AS (SELECT count(*) AS n FROM delivery_orders o LEFT JOIN restaurants r
           ON o.restaurant_id = r.restaurant_id)
SELECT count(*) AS feed_rows,
       count(*) FILTER (WHERE k.k IS NOT NULL) AS matched_rows,
       count(*) FILTER (WHERE k.k IS NULL) AS unmatched_rows,
       (SELECT n FROM e) AS enriched_rows,
       (SELECT n FROM e) - count(*) AS fanout_rows
FROM delivery_orders o LEFT JOIN k ON o.restaurant_id = k.restaurant_id
"""


def status_spelling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status spelling and whether the delivered rule counts it."""
    return ops.status_spelling_audit(load_feeds(spark, tables_dir).orders)


STATUS_SPELLING_AUDIT_SQL = """
SELECT status, upper(trim(status)) AS normalized, count(*) AS rows,
       coalesce(status = 'DELIVERED', false) AS counted_as_delivered
FROM delivery_orders GROUP BY status
"""


def negative_duration_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows handed over before they were placed."""
    return ops.negative_duration_orders(load_feeds(spark, tables_dir).orders)


NEGATIVE_DURATION_ORDERS_SQL = """
SELECT order_id, ingested_at, restaurant_id, status, order_ts, delivered_ts,
       date_diff('second', order_ts, delivered_ts) / 60.0 AS minutes
FROM delivery_orders
WHERE order_ts IS NOT NULL AND delivered_ts IS NOT NULL AND delivered_ts < order_ts
"""


def shared_name_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact restaurant names used by more than one restaurant id."""
    return ops.shared_name_restaurants(load_feeds(spark, tables_dir).restaurants)


SHARED_NAME_RESTAURANTS_SQL = """
SELECT name, count(DISTINCT restaurant_id) AS restaurants, count(DISTINCT city) AS cities
FROM restaurants GROUP BY name HAVING count(DISTINCT restaurant_id) >= 2
"""


def restaurant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only in case or spacing."""
    return ops.restaurant_name_variants(load_feeds(spark, tables_dir).restaurants)


RESTAURANT_NAME_VARIANTS_SQL = """
WITH k AS (SELECT restaurant_id, name,
                  lower(regexp_replace(trim(name, E' \\t\\n\\r\\f\\v'), '\\s+', ' ', 'g')) AS name_key
           FROM restaurants)
SELECT name_key, count(DISTINCT name) AS variants, count(DISTINCT restaurant_id) AS restaurants
FROM k GROUP BY name_key HAVING count(DISTINCT name) >= 2
"""


def _known_id_join(orders: DataFrame, restaurants: DataFrame,
                   broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> dict:
    """How to join orders to the snapshot's ids: broadcast when the ids' measured size
    allows, otherwise a shuffle with the hot restaurants' orders split off."""
    if fits_broadcast(restaurants.select("restaurant_id"), broadcast_limit_bytes):
        return {"broadcast": True}
    return {"broadcast": False, "hot_ids": hot_restaurants(orders)}


def validate_feed(spark: SparkSession, orders: DataFrame, restaurants: DataFrame,
                  path: str, broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Check every order row, write the valid ones unchanged to ``path``/clean and the others
    with their reasons to ``path``/quarantine, log the count per reason, and return all
    written rows with ``valid`` and ``reasons``. Each table takes its own pass over the feed,
    so no row is written twice.
    """
    checked = ops.validate_orders(orders, restaurants,
                                  **_known_id_join(orders, restaurants, broadcast_limit_bytes))
    clean = checked.where("valid").select(*[f"`{c}`" for c in orders.columns])
    quarantine = checked.where("not valid").drop("valid")
    tables = []
    for name, rows in (("clean", clean), ("quarantine", quarantine)):
        rows.write.mode("overwrite").parquet(f"{path}/{name}")
        tables.append(spark.read.schema(rows.schema).parquet(f"{path}/{name}"))
    clean, quarantine = tables
    for row in quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect():
        log.info("quarantined for %s: %d rows", row["reason"], row["count"])
    none = F.array().cast("array<string>")
    return (clean.withColumns({"valid": F.lit(True), "reasons": none})
            .unionByName(quarantine.withColumn("valid", F.lit(False))))


def orders_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with its validity and the sorted list of rules it breaks."""
    feeds = load_feeds(spark, tables_dir)
    written = validate_feed(spark, feeds.orders, feeds.restaurants,
                            output_dir(spark, "validated_orders"))
    return written.select("order_id", "ingested_at", "valid", "reasons")


ORDERS_FEED_VALIDATION_SQL = """
WITH k AS (SELECT DISTINCT restaurant_id FROM restaurants),
r AS (
  SELECT o.order_id, o.ingested_at, list_filter([
    CASE WHEN o.late_delivery IS NOT NULL AND o.late_delivery NOT IN (0, 1) THEN 'bad_late_flag' END,
    CASE WHEN o.status IS NULL OR o.status NOT IN ('DELIVERED','CANCELLED','REJECTED','PLACED','OUT_FOR_DELIVERY')
         THEN 'bad_status' END,
    CASE WHEN o.order_ts IS NOT NULL AND o.delivered_ts IS NOT NULL AND o.delivered_ts < o.order_ts
         THEN 'delivered_before_order' END,
    CASE WHEN o.order_ts IS NULL THEN 'missing_order_ts' END,
    CASE WHEN o.restaurant_id IS NULL THEN 'missing_restaurant' END,
    CASE WHEN o.order_value IS NULL THEN 'missing_value' END,
    CASE WHEN o.restaurant_id IS NOT NULL AND k.restaurant_id IS NULL THEN 'unknown_restaurant' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM delivery_orders o LEFT JOIN k ON o.restaurant_id = k.restaurant_id)
SELECT order_id, ingested_at, len(reasons) = 0 AS valid, reasons FROM r
"""


def drop_quality_metrics(spark: SparkSession, tables_dir: str, monitoring: str | None = None) -> DataFrame:
    """Per drop, rows breaking each monitored rule; added to the table at ``monitoring``.

    The table has a folder for each drop: a drop that is run again replaces its own row, and
    other drops keep theirs. Returns the whole table. Without a path it is a new one.
    """
    feeds = load_feeds(spark, tables_dir)
    metrics = ops.drop_quality(feeds.orders, feeds.restaurants,
                               **_known_id_join(feeds.orders, feeds.restaurants))
    path = monitoring or output_dir(spark, "drop_quality")
    write_by_day(metrics, path, replace="days", day="batch_dt")
    return read_by_day(spark, path, metrics.schema)


DROP_QUALITY_METRICS_SQL = """
WITH k AS (SELECT DISTINCT restaurant_id FROM restaurants)
SELECT batch_dt, count(*) AS rows,
  count(*) FILTER (WHERE order_ts IS NULL) AS null_order_ts,
  count(*) FILTER (WHERE o.restaurant_id IS NULL) AS null_restaurant_id,
  count(*) FILTER (WHERE o.restaurant_id IS NOT NULL AND k.restaurant_id IS NULL) AS unknown_restaurant,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN
                   ('DELIVERED','CANCELLED','REJECTED','PLACED','OUT_FOR_DELIVERY')) AS non_standard_status,
  count(*) FILTER (WHERE order_ts IS NOT NULL AND delivered_ts IS NOT NULL
                   AND delivered_ts < order_ts) AS negative_duration,
  count(*) FILTER (WHERE order_value IS NULL) AS null_order_value
FROM delivery_orders o LEFT JOIN k ON o.restaurant_id = k.restaurant_id
GROUP BY batch_dt
"""
