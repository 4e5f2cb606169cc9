"""Model jobs: restaurant segments, late-delivery probability, delivery minutes and the
daily order forecast. Test rows are the orders whose id is divisible by five."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import delivered, delivery_seconds
from ordermart.operators import analytics, models
from ordermart.operators.versions import latest_versions
from ordermart.plans.analytics import _filled
from ordermart.sources.feeds import load_feeds

TEST_SHARE_DIVISOR = 5
FORECAST_LAST_TRAIN_DAY = dt.date(2026, 4, 23)
FORECAST_DAYS = 7


def _is_test() -> F.Column:
    return F.pmod(F.col("order_id"), F.lit(TEST_SHARE_DIVISOR)) == 0


def restaurant_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five restaurant segments by volume, speed, lateness and basket size."""
    lifetime = analytics.restaurant_lifetime_metrics(load_feeds(spark, tables_dir).orders)
    segments, centres = models.kmeans_fixed_point(models.segment_features(lifetime))
    return models.with_centres(segments, centres)


def _delivered_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = load_feeds(spark, tables_dir).orders.select(
        "order_id", "ingested_at", "restaurant_id", "city", "order_ts", "delivered_ts",
        "status", "late_delivery")
    return latest_versions(orders).where(delivered())


def late_delivery_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability, at order time, that a delivered order is flagged late."""
    rows = _delivered_latest(spark, tables_dir)
    labelled = (rows.where(F.col("late_delivery").isin(0, 1) & F.col("order_ts").isNotNull())
                .withColumn("label", F.col("late_delivery").cast("double")))
    return models.late_probability(labelled.where(~_is_test()), labelled.where(_is_test()))


def delivery_minutes_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery minutes predicted at order time."""
    rows = _delivered_latest(spark, tables_dir)
    minutes = delivery_seconds() / F.lit(60.0)
    labelled = rows.where(minutes.between(0, 180)).withColumn("label", minutes)
    return models.predicted_minutes(labelled.where(~_is_test()), labelled.where(_is_test()))


def daily_orders_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders per city for the week after the training period."""
    return models.seasonal_forecast(_filled(spark, tables_dir), FORECAST_LAST_TRAIN_DAY,
                                    FORECAST_DAYS)
