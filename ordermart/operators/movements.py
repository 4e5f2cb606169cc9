"""How figures move: orders under way at one moment, changes to figures already known, and the
causes of a difference between reported and real order value.

All three are built from signed changes that are added up. No earlier state is rebuilt, no
order is compared with another, and running sums cross a large city or a long period through
totals per hour or day, so one city never has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import day_of, delivered
from ordermart.operators.versions import latest_versions
from ordermart.schemas import DELIVERED


#: Orders whose moments one task sorts: a few dozen MB of memory, however large the feed is.
ORDERS_A_TASK = 250_000


def peak_open_orders(orders: DataFrame, parts: int | None = None) -> DataFrame:
    """The most orders of a city under way at one moment of each day: city, day, peak_orders, peak_at.

    ``orders`` has each order once. One is open from ``order_ts`` until just before
    ``delivered_ts``; orders without both, or delivered no later than ordered, are never open.
    ``peak_at`` is the day's first moment with that number, midnight if it was carried over.
    ``parts`` is the number of tasks that share the hours of all cities; Spark chooses by default.
    """
    open_orders = orders.where(F.col("delivered_ts") > F.col("order_ts"))
    # An order that is open at midnight marks it, so that a day without any event has a row.
    midnights = F.expr("IF(to_date(delivered_ts) > to_date(order_ts), transform("
                       "sequence(date_add(to_date(order_ts), 1), to_date(delivered_ts)), "
                       "d -> struct(CAST(d AS TIMESTAMP_NTZ) AS at, 0L AS change)), array())")
    events = (open_orders.select("city", F.inline(F.concat(F.array(
        F.struct(F.col("order_ts").alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct(F.col("delivered_ts").alias("at"), F.lit(-1).cast("long").alias("change"))), midnights)))
        .withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz")))
    # Each hour starts from what the hours before it left open; there are few hours in a city.
    before = Window.partitionBy("city").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("city", "hour").agg(F.sum("change").alias("net"))
               .select("city", F.col("hour").alias("at"),
                       F.coalesce(F.sum("net").over(before), F.lit(0)).alias("change"), "hour"))
    # Rows of one moment are peers in this frame, so all of them count at once.
    so_far = Window.partitionBy("city", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    changes = events.unionByName(carried)
    if parts:
        changes = changes.repartition(parts, "city", "hour")
    levels = changes.select("city", "at", F.sum("change").over(so_far).alias("open"))
    peaks = (levels.where("open > 0").groupBy("city", F.to_date("at").alias("day"))
             .agg(F.min(F.struct((-F.col("open")).alias("fewer"), "at")).alias("peak")))
    return peaks.select("city", "day", (-F.col("peak.fewer")).alias("peak_orders"), F.col("peak.at").alias("peak_at"))


def day_restatements(orders: DataFrame) -> DataFrame:
    """What each day's arrivals changed in the delivered orders and value known per order day and city.

    A version of an order counts from the day it arrives until the day a later one arrives, so
    it adds its value on the first and takes it back on the second. One row per (received_on,
    dt, city) whose figures changed, with the change and the figures after it.
    """
    received = F.to_date("ingested_at").alias("received_on")
    known = F.struct("ingested_at", delivered().alias("counts"), day_of("order_ts").alias("dt"), "city",
                     F.coalesce("order_value", F.lit(0)).alias("value"))
    versions = (orders.repartition("order_id").groupBy("order_id", received)
                .agg(F.max(known).alias("v")).select("order_id", "received_on", "v.*"))
    replaced = F.lead("received_on").over(Window.partitionBy("order_id").orderBy("received_on"))
    changes = (versions.withColumn("replaced_on", replaced).where("counts")
               .select("dt", "city", F.inline(F.array(
                   F.struct("received_on", F.lit(1).alias("sign"), F.col("value").alias("change")),
                   F.struct(F.col("replaced_on").alias("received_on"), F.lit(-1).alias("sign"),
                            (-F.col("value")).alias("change")))))
               .where(F.col("received_on").isNotNull()))
    moved = (changes.groupBy("received_on", "dt", "city")
             .agg(F.sum("sign").alias("orders_change"), F.sum("change").cast("decimal(38,2)").alias("gmv_change"))
             .where("orders_change <> 0 OR gmv_change <> 0"))
    until = Window.partitionBy("dt", "city").orderBy("received_on").rowsBetween(Window.unboundedPreceding, 0)
    return moved.select("received_on", "dt", "city", "orders_change", "gmv_change",
                        F.sum("orders_change").over(until).alias("orders_after"),
                        F.sum("gmv_change").over(until).cast("decimal(38,2)").alias("gmv_after"))


def gmv_reconciliation(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per order day, the reported order value, what each cause adds to it, and the real value.

    The reported value counts a row once for each snapshot row of its restaurant. ``key_fanout``
    takes the repeats back, ``copies`` those of rows received twice, ``superseded`` the earlier
    versions of orders, and ``spelling`` adds deliveries whose status is spelled differently.

    The feed is read and shuffled once. Everything else works on sums per day and restaurant.
    """
    versions = (orders.repartition("order_id").groupBy("order_id", "ingested_at")
                .agg(F.first(F.struct("restaurant_id", day_of("order_ts").alias("dt"), "status",
                                      F.coalesce("order_value", F.lit(0)).alias("value"))).alias("v"),
                     F.count(F.lit(1)).alias("copies")))
    newest = F.max("ingested_at").over(Window.partitionBy("order_id"))
    rows = versions.withColumn("latest", F.col("ingested_at") == newest).select("v.*", "copies", "latest")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias(name)

    exact = F.when(delivered(), F.col("value"))
    spelled = F.when(F.upper(F.trim("status")) == DELIVERED, F.col("value"))
    sums = rows.groupBy("dt", "restaurant_id").agg(
        total(exact * F.col("copies"), "received"), total(exact, "once"),
        total(F.when(F.col("latest"), exact), "latest"), total(F.when(F.col("latest"), spelled), "clean"))
    keys = (restaurants.groupBy(F.col("restaurant_id").alias("_key")).agg(F.count(F.lit(1)).alias("snapshot_rows")))
    joined = sums.join(keys, F.col("restaurant_id") == F.col("_key"), "left")
    days = joined.groupBy("dt").agg(
        total(F.col("received") * F.coalesce("snapshot_rows", F.lit(1)), "reported"),
        *(total(F.col(c), c) for c in ("received", "once", "latest", "clean")))

    def change(after: str, before: str, name: str) -> Column:
        return (F.col(after) - F.col(before)).cast("decimal(38,2)").alias(name)

    return days.select("dt", F.col("reported").alias("reported_gmv"), change("received", "reported", "key_fanout"),
                       change("once", "received", "copies"), change("latest", "once", "superseded"),
                       change("clean", "latest", "spelling"), F.col("clean").alias("clean_gmv"))


def delivered_latest(orders: DataFrame, parts: int | None = None) -> DataFrame:
    """The delivered orders among the latest versions, with the columns that open orders need.
    With ``parts``, that many tasks share the orders."""
    needed = orders.select("order_id", "ingested_at", "city", "order_ts", "delivered_ts", "status")
    if parts:
        needed = needed.repartition(parts, "order_id")
    return latest_versions(needed).where(delivered())
