"""Laws that tie the layers and reports together, and results that do not depend on
session settings or input partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from fixture import orders_df, restaurants_df
from ordermart.operators import reports
from ordermart.operators.enrich import enrich_orders
from ordermart.operators.metrics import city_day, restaurant_day
from ordermart.plans.common import daily_metrics, enriched
from ordermart.sources.feeds import load_feeds


@pytest.fixture(scope="module")
def layers(spark, data_root):
    feeds = load_feeds(spark, os.path.join(data_root, "sf0.01"))
    silver = enriched(feeds).cache()
    gold = restaurant_day(silver).cache()
    return feeds, silver, gold


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_order_and_value_totals_agree_everywhere(layers):
    feeds, silver, gold = layers
    delivered = silver.where(F.col("status") == "DELIVERED")
    assert _total(gold, "orders_delivered") == delivered.count()
    gmv = _total(gold, "gmv")
    assert gmv == _total(delivered, "order_value")
    assert gmv == _total(city_day(silver), "total_gmv")
    assert gmv == _total(reports.city_gmv_trend(gold), "total_gmv")
    assert gmv == _total(reports.city_dashboard(gold), "total_revenue")
    assert gmv == _total(reports.daily_summary(gold), "total_revenue")
    assert gmv == _total(reports.gmv_by_city(gold), "total_gmv")
    assert _total(reports.daily_orders(gold), "total_orders") == delivered.count()


def test_city_day_matches_trend_per_group(layers):
    _, silver, gold = layers
    a = {(r["dt"], r["city"]): (r["total_orders"], r["total_gmv"]) for r in city_day(silver).collect()}
    b = {(r["dt"], r["city"]): (r["total_orders"], r["total_gmv"])
         for r in reports.city_gmv_trend(gold).collect()}
    assert a == b


def test_unique_keys_keep_the_row_count(layers):
    feeds, silver, _ = layers
    unique = feeds.restaurants.dropDuplicates(["restaurant_id"])
    assert enrich_orders(feeds.orders, unique).count() == feeds.orders.count()
    extra = (feeds.restaurants.groupBy("restaurant_id").count().where("count > 1")
             .select("restaurant_id", (F.col("count") - 1).alias("extra")))
    fanout = (feeds.orders.join(extra, "restaurant_id").agg(F.sum("extra")).first()[0]) or 0
    assert silver.count() == feeds.orders.count() + fanout


def test_results_do_not_depend_on_partitioning(spark, data_root, layers):
    feeds, _, gold = layers
    shuffled = feeds.orders.repartition(13, F.rand(seed=3))
    again = restaurant_day(enrich_orders(shuffled, feeds.restaurants))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, gold.collect()), key=repr)


@pytest.mark.parametrize("ansi,zone", [("false", "America/New_York"), ("true", "Asia/Kolkata")])
def test_results_do_not_depend_on_session_settings(spark, ansi, zone):
    expected = sorted(map(tuple, restaurant_day(enrich_orders(orders_df(spark), restaurants_df(spark))).collect()),
                      key=repr)
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(map(tuple, restaurant_day(enrich_orders(orders_df(spark), restaurants_df(spark))).collect()),
                     key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert got == expected


def test_daily_metrics_job_equals_the_operators(spark, data_root, layers):
    _, _, gold = layers
    job = daily_metrics(spark, os.path.join(data_root, "sf0.01"))
    assert job.count() == gold.count()
