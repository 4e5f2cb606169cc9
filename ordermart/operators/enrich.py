"""Order enrichment: the order day and the restaurant's name and cuisine.

The join is a left outer equi-join on ``restaurant_id`` that drops and deduplicates
nothing: an unknown or NULL id keeps NULL name and cuisine, and a key repeated k times
in the snapshot yields k rows. The caller decides whether the restaurant side is
broadcast (after checking its size, see ``ordermart.plans.sizing``); otherwise Spark
shuffles both sides and adaptive execution splits the partitions of hot restaurants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import day_of
from ordermart.sources.feeds import quoted


def with_day(df: DataFrame, ts: str = "order_ts", out: str = "dt") -> DataFrame:
    """Append ``out``, the calendar date of ``ts``; an existing column of that name
    (such as a folder-name column) is replaced, never used."""
    keep = [quoted(c) for c in df.columns if c != out]
    return df.select(*keep, day_of(ts).alias(out))


def restaurant_lookup(restaurants: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """The three snapshot columns enrichment needs, names untrimmed."""
    return restaurants.select(
        F.col(key).alias("_key"),
        F.col("name").alias("restaurant_name"),
        F.col("cuisine"),
    )


def attach_restaurants(orders: DataFrame, restaurants: DataFrame, key: str = "restaurant_id",
                       broadcast: bool = False) -> DataFrame:
    """All order columns, then ``restaurant_name`` and ``cuisine`` from the snapshot."""
    lookup = restaurant_lookup(restaurants, key)
    if broadcast:
        lookup = F.broadcast(lookup)
    dropped = {"restaurant_name", "cuisine"}
    left = orders.select(*[quoted(c) for c in orders.columns if c not in dropped])
    joined = left.join(lookup, left[key] == lookup["_key"], "left")
    return joined.drop("_key")


def enrich_orders(orders: DataFrame, restaurants: DataFrame, key: str = "restaurant_id",
                  broadcast: bool = False) -> DataFrame:
    """The enriched orders rows: feed columns, ``dt``, ``restaurant_name``, ``cuisine``."""
    return attach_restaurants(with_day(orders), restaurants, key, broadcast)


def split_hot_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   hot_ids: list, condition=None) -> DataFrame:
    """Left outer join on ``left_key == right_key`` (and ``condition(l, r)``), with the
    rows of a few hot keys joined to a broadcast of only their right-side rows and all
    other rows joined with a shuffle. The result has the rows of the plain join."""

    def on(lhs: DataFrame, rhs: DataFrame):
        cond = lhs[left_key] == rhs[right_key]
        return cond if condition is None else cond & condition(lhs, rhs)

    if not hot_ids:
        return left.join(right, on(left, right), "left")
    hot = F.coalesce(F.col(left_key).isin(hot_ids), F.lit(False))
    hot_left, cold_left = left.where(hot), left.where(~hot)
    hot_right = F.broadcast(right.where(F.col(right_key).isin(hot_ids)))
    cold_right = right.where(~F.col(right_key).isin(hot_ids))
    return (hot_left.join(hot_right, on(hot_left, hot_right), "left")
            .unionByName(cold_left.join(cold_right, on(cold_left, cold_right), "left")))


def attach_restaurants_split(orders: DataFrame, restaurants: DataFrame, hot_ids: list,
                             key: str = "restaurant_id") -> DataFrame:
    """``attach_restaurants`` for a restaurant table too large to broadcast, with the
    orders of a few hot restaurants kept out of the shuffle (see ``split_hot_join``)."""
    lookup = restaurant_lookup(restaurants, key)
    dropped = {"restaurant_name", "cuisine"}
    left = orders.select(*[quoted(c) for c in orders.columns if c not in dropped])
    return split_hot_join(left, lookup, key, "_key", hot_ids).drop("_key")
