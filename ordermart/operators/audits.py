"""Audits of the raw feeds: copies, late rows, unknown keys, spellings and row rules.

All audits aggregate before they join, so a restaurant with a large share of the orders
is reduced to one row per task before any shuffle, and the restaurant side of a join is
a set of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import day_of, delivered, delivery_minutes, drop_date
from ordermart.operators.enrich import split_hot_join
from ordermart.schemas import ORDER_STATUSES
from ordermart.sources.feeds import quoted

# Row rules of the order feed, in ascending order of their names.
RULE_NAMES = (
    "bad_late_flag",
    "bad_status",
    "delivered_before_order",
    "missing_order_ts",
    "missing_restaurant",
    "missing_value",
    "unknown_restaurant",
)


def rule_conditions(known: Column) -> dict[str, Column]:
    """Conditions of the row rules; ``known`` is true when the restaurant id is in the
    snapshot. Each condition is never NULL."""
    status = F.col("status")
    both = F.col("order_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    return {
        "bad_late_flag": F.col("late_delivery").isNotNull() & ~F.col("late_delivery").isin(0, 1),
        "bad_status": status.isNull() | ~status.isin(*ORDER_STATUSES),
        "delivered_before_order": both & (F.col("delivered_ts") < F.col("order_ts")),
        "missing_order_ts": F.col("order_ts").isNull(),
        "missing_restaurant": F.col("restaurant_id").isNull(),
        "missing_value": F.col("order_value").isNull(),
        "unknown_restaurant": F.col("restaurant_id").isNotNull() & ~F.coalesce(known, F.lit(False)),
    }


def known_ids(restaurants: DataFrame) -> DataFrame:
    """Distinct restaurant ids of the snapshot, flagged as known."""
    return (restaurants.select(F.col("restaurant_id").alias("_known_id")).distinct()
            .withColumn("_known", F.lit(True)))


def with_known_flag(orders: DataFrame, restaurants: DataFrame, broadcast: bool = False,
                    hot_ids: list | None = None) -> DataFrame:
    """Orders plus ``_known``: true when the id exists in the snapshot. No fan-out.

    The distinct ids are broadcast when ``broadcast``; otherwise the join shuffles, with
    the orders of ``hot_ids`` kept out of the shuffle."""
    keys = known_ids(restaurants)
    if broadcast:
        keys = F.broadcast(keys)
        return (orders.join(keys, orders["restaurant_id"] == keys["_known_id"], "left")
                .drop("_known_id"))
    return split_hot_join(orders, keys, "restaurant_id", "_known_id", hot_ids or []).drop("_known_id")


def validate_orders(orders: DataFrame, restaurants: DataFrame, broadcast: bool = False,
                    hot_ids: list | None = None) -> DataFrame:
    """All order columns plus ``valid`` and ``reasons`` (sorted rule names broken)."""
    flagged = with_known_flag(orders, restaurants, broadcast, hot_ids)
    rules = rule_conditions(F.col("_known"))
    reasons = F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in RULE_NAMES]))
    return (flagged.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("_known"))


def drop_quality(orders: DataFrame, restaurants: DataFrame, broadcast: bool = False,
                 hot_ids: list | None = None) -> DataFrame:
    """Per drop (batch_dt): rows and the number of rows breaking each monitored rule."""
    flagged = with_known_flag(orders, restaurants, broadcast, hot_ids)
    rules = rule_conditions(F.col("_known"))
    return flagged.groupBy("batch_dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rules["missing_order_ts"]).alias("null_order_ts"),
        F.count_if(rules["missing_restaurant"]).alias("null_restaurant_id"),
        F.count_if(rules["unknown_restaurant"]).alias("unknown_restaurant"),
        F.count_if(rules["bad_status"]).alias("non_standard_status"),
        F.count_if(rules["delivered_before_order"]).alias("negative_duration"),
        F.count_if(rules["missing_value"]).alias("null_order_value"),
    )


def exact_duplicates_by_drop(orders: DataFrame) -> DataFrame:
    """Per drop: rows, distinct rows over all columns (NULLs equal), repeated rows.

    Copies share order and arrival; their other columns are compared by a hash, so that long
    notes don't travel.
    """
    others = [quoted(c) for c in orders.columns if c not in ("batch_dt", "order_id", "ingested_at")]
    # The hash alone passes over NULLs, wherever they stand.
    content = F.xxhash64(*others, *(c.isNull() for c in others)).alias("_content")
    distinct_rows = (orders.groupBy("batch_dt", "order_id", "ingested_at", content)
                     .agg(F.count(F.lit(1)).alias("_n")))
    return (distinct_rows.groupBy("batch_dt")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select("batch_dt", drop_date("batch_dt").alias("drop_date"), "rows",
                    "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))


def late_arrivals_by_drop(orders: DataFrame) -> DataFrame:
    """Per drop: rows, rows without order time, rows for days older than the day
    before the drop, and the largest lag in days."""
    dated = orders.select("batch_dt", drop_date("batch_dt").alias("drop_date"),
                          day_of("order_ts").alias("order_day"))
    return dated.groupBy("batch_dt", "drop_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_day").isNull()).alias("undated_rows"),
        F.count_if(F.col("order_day") < F.date_sub("drop_date", 1)).alias("late_rows"),
        F.max(F.datediff("drop_date", "order_day")).cast("int").alias("max_lag_days"),
    )


def unknown_restaurant_orders(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Restaurant ids used by orders but absent from the snapshot, with volume and value."""
    per_id = (orders.where(F.col("restaurant_id").isNotNull())
              .groupBy("restaurant_id")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.count_if(delivered()).alias("delivered_orders"),
                   F.sum(F.when(delivered(), F.col("order_value"))).cast("decimal(28,2)").alias("gmv")))
    keys = restaurants.select("restaurant_id").distinct()
    return per_id.join(keys, "restaurant_id", "left_anti")


def restaurant_duplicate_keys(restaurants: DataFrame) -> DataFrame:
    """Keys present more than once in the snapshot, with the number of distinct copies."""
    versions = restaurants.groupBy(*restaurants.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("restaurant_id")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1)
            .withColumn("conflicting", F.col("versions") > 1))


def join_fanout_audit(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row reconciling feed rows with enriched rows of the left join."""
    per_id = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_n"))
    copies = restaurants.groupBy(F.col("restaurant_id").alias("_rid")).agg(
        F.count(F.lit(1)).alias("_k"))
    joined = per_id.join(copies, per_id["restaurant_id"] == copies["_rid"], "left")
    totals = joined.agg(
        F.sum("_n").alias("feed_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_n"))), F.lit(0)).alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("unmatched_rows"),
        F.sum(F.col("_n") * F.coalesce(F.col("_k"), F.lit(1))).alias("enriched_rows"),
    )
    return totals.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("feed_rows", "matched_rows", "unmatched_rows", "enriched_rows")],
        (F.coalesce(F.col("enriched_rows"), F.lit(0))
         - F.coalesce(F.col("feed_rows"), F.lit(0))).cast("bigint").alias("fanout_rows"))


def status_spelling_audit(orders: DataFrame) -> DataFrame:
    """Every raw status spelling, its normalised form, count, and whether it counts."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
            .select("status", F.upper(F.trim("status")).alias("normalized"), "rows",
                    F.coalesce(delivered(), F.lit(False)).alias("counted_as_delivered")))


def negative_duration_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose hand-over time is earlier than their order time."""
    return (orders.where(F.col("order_ts").isNotNull() & F.col("delivered_ts").isNotNull()
                         & (F.col("delivered_ts") < F.col("order_ts")))
            .select("order_id", "ingested_at", "restaurant_id", "status", "order_ts",
                    "delivered_ts", delivery_minutes().alias("minutes")))


def shared_name_restaurants(restaurants: DataFrame) -> DataFrame:
    """Exact names held by at least two restaurant ids."""
    return (restaurants.groupBy("name")
            .agg(F.count_distinct("restaurant_id").alias("restaurants"),
                 F.count_distinct("city").alias("cities"))
            .where(F.col("restaurants") >= 2))


def name_key(name: Column) -> Column:
    """Name with outer white space removed, inner runs collapsed, lower-cased."""
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def restaurant_name_variants(restaurants: DataFrame) -> DataFrame:
    """Name keys that at least two distinct exact names map to."""
    return (restaurants.withColumn("name_key", name_key(F.col("name")))
            .groupBy("name_key")
            .agg(F.count_distinct("name").alias("variants"),
                 F.count_distinct("restaurant_id").alias("restaurants"))
            .where(F.col("variants") >= 2))
