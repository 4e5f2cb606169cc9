"""Typed readers for the order feed, the restaurant snapshot and the change log."""

from ordermart.sources.feeds import (
    FeedTables,
    bind_by_name,
    load_feeds,
    read_csv_drops,
    read_orders,
    read_restaurant_changes,
    read_restaurants,
    read_typed,
)

__all__ = [
    "FeedTables",
    "bind_by_name",
    "load_feeds",
    "read_csv_drops",
    "read_orders",
    "read_restaurant_changes",
    "read_restaurants",
    "read_typed",
]
