"""The enrichment join when the restaurant table is too large to broadcast."""

import datetime as dt
import os
import tempfile

from compare import assert_same
from ordermart.plans.common import ENRICHED_ORDERS_SQL, enrich_at_scale, hot_restaurants
from ordermart.plans.refresh import build_silver
from ordermart.sources.feeds import load_feeds


def test_hot_restaurant_is_found(spark, data_root):
    feeds = load_feeds(spark, os.path.join(data_root, "sf0.01"))
    assert 50000007 in hot_restaurants(feeds.orders)


def test_split_join_equals_left_join(spark, data_root):
    tables = os.path.join(data_root, "odd")
    feeds = load_feeds(spark, tables)
    # A limit below the whole table's size but above the hot restaurants' rows.
    joined, broadcast = enrich_at_scale(feeds.orders, feeds.restaurants, broadcast_limit_bytes=4000)
    assert not broadcast
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "Union" in plan
    assert_same(joined, tables, ENRICHED_ORDERS_SQL)


def test_silver_write_through_the_split_join(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    feeds = load_feeds(spark, tables)
    result = build_silver(feeds.orders, feeds.restaurants, tempfile.mkdtemp(prefix="silver-split-"),
                          broadcast_limit_bytes=1000)
    assert not result.broadcast and result.orders_rows == 31113
    assert_same(result.table, tables, ENRICHED_ORDERS_SQL)
