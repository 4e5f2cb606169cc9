"""Physical plans: pushdown, pruning, no Python in the hot path, bounded top-k."""

import os

from ordermart.operators.enrich import enrich_orders
from ordermart.plans import audits, reports
from ordermart.sources.feeds import load_feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_pushes_status_and_prunes_columns(spark, data_root):
    df = reports.city_dashboard(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(status,DELIVERED)" in text
    assert "notes" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_five_per_day_limits_rows_before_the_shuffle(spark, data_root):
    df = reports.top_restaurants_per_day(spark, os.path.join(data_root, "sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_small_dimension_is_broadcast_and_large_is_not(spark, data_root):
    feeds = load_feeds(spark, os.path.join(data_root, "sf0.001"))
    small = enrich_orders(feeds.orders, feeds.restaurants, broadcast=True)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = enrich_orders(feeds.orders, feeds.restaurants, broadcast=False)
        assert "SortMergeJoin" in large._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_latest_versions_is_an_aggregate(spark, data_root):
    df = audits.orders_latest_version(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in text and "Window" not in text
