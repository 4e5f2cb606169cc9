"""Approximate answers with bounded error and bounded memory.

* distinct restaurants: HyperLogLog++ (``approx_count_distinct``);
* delivery-time quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose
  answers are values of the data with rank error at most n / accuracy;
* heavy hitters: a frequent-items summary of bounded size (``approx_top_k``);
* sampled means: a Bernoulli sample, each row kept independently.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import delivered, delivery_seconds


def approx_distinct_restaurants(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated active restaurants per (dt, city) over delivered rows."""
    return (orders.where(delivered())
            .groupBy(F.to_date("order_ts").alias("dt"), "city")
            .agg(F.approx_count_distinct("restaurant_id", rsd).cast("bigint")
                 .alias("approx_active_restaurants")))


def approx_delivery_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per city."""
    minutes = delivery_seconds() / F.lit(60.0)
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (orders.where(delivered() & delivery_seconds().isNotNull())
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
            .select("city", "deliveries", F.col("_q")[0].alias("approx_p50"),
                    F.col("_q")[1].alias("approx_p90")))


def heavy_hitters(ids: DataFrame, share: float = 0.0075, counters: int = 10_000) -> DataFrame:
    """(restaurant_id, est_orders): ids that hold at least ``share`` of the rows, by an estimate.

    ``ids`` has one non-null ``restaurant_id`` per counted row. Every task keeps a summary of at
    most ``counters`` ids, whatever their number. An estimate is off by at most 3.5 / ``counters``
    of all rows (0.035% by default).
    """
    most = math.ceil(1 / share)
    found = ids.agg(F.count(F.lit(1)).alias("_rows"),
                    F.expr(f"approx_top_k(restaurant_id, {most}, {counters})").alias("_top"))
    return (found.select("_rows", F.inline("_top")).where(F.col("count") >= F.col("_rows") * share)
            .select(F.col("item").alias("restaurant_id"), F.col("count").alias("est_orders")))


def sampled_mean_value(orders: DataFrame, fraction: float = 0.02, seed: int = 17) -> DataFrame:
    """Mean delivered order value per city from a Bernoulli sample of rows."""
    sample = orders.where(delivered() & F.col("order_value").isNotNull()).sample(
        withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("city").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.avg(F.col("order_value").cast("double")).alias("est_mean_value"))
