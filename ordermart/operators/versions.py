"""Order versions: the latest received row of each order.

An order can arrive several times: exact copies of a drop, and later versions with a
later ``ingested_at``. The latest version is found with an aggregate, not a window, so
Spark combines rows on the map side and no order's rows have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.feeds import quoted


def latest_versions(orders: DataFrame, key: str | list[str] = "order_id",
                    version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    Rows sharing key and version are identical in the feed, so the pick is unique.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in orders.columns if c not in keys and c != version]
    newest = F.max(F.struct(quoted(version).alias(version),
                            *[quoted(c).alias(c) for c in others])).alias("_v")
    picked = orders.groupBy(*keys).agg(newest)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_v.`{c}`").alias(c)
                           for c in orders.columns])
