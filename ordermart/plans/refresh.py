"""The batch refresh: raw feeds -> enriched orders (silver) -> daily metrics (gold).

Each layer is written once and read back from storage, so the daily metrics are built
from the completed enriched table and no layer's lineage is recomputed for counts:
row counts are observed while the tables are written. Writes replace whole tables, so
re-running after a stop at any point rewrites both tables from the inputs and ends
with the same result as one uninterrupted run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.operators.enrich import enrich_orders, with_day
from ordermart.operators.metrics import restaurant_day
from ordermart.operators.reports import preview
from ordermart.plans.common import enrich_at_scale
from ordermart.plans.sizing import DEFAULT_BROADCAST_BYTES
from ordermart.plans.storage import read_by_day, write_by_day
from ordermart.sources.feeds import read_orders, read_restaurants

log = logging.getLogger(__name__)


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _enriched_schema(orders: DataFrame) -> T.StructType:
    extra = [f for f in orders.schema.fields
             if f.name not in schemas.SILVER.fieldNames()]
    base = schemas.ORDERS.fields + extra
    return T.StructType(base + schemas.SILVER.fields[len(schemas.ORDERS.fields):])


def load_bronze(spark: SparkSession, orders_path, restaurants_path,
                fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """The raw feeds, typed by name; nothing filtered or repaired."""
    return read_orders(spark, orders_path, fmt), read_restaurants(spark, restaurants_path, fmt)


@dataclass
class SilverResult:
    table: DataFrame
    rows: int
    orders_rows: int
    restaurants_rows: int
    broadcast: bool


def build_silver(orders: DataFrame, restaurants: DataFrame, path: str,
                 broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> SilverResult:
    """Enrich the orders, write them by order day replacing the table, and read back.

    The restaurant side is broadcast only when its measured size is within the limit.
    Otherwise both sides shuffle on ``restaurant_id``. The rows are re-clustered by day
    before the write, so that each day gets a few large files; with a broadcast, they move
    before they get the restaurant's columns.
    """
    spark = orders.sparkSession
    orders_counted, orders_obs = _count(orders, "orders")
    restaurants_counted, restaurants_obs = _count(restaurants, "restaurants")
    joined, small = enrich_at_scale(orders_counted, restaurants_counted, broadcast_limit_bytes)
    if small:
        joined = enrich_orders(with_day(orders_counted).hint("rebalance", "dt"), restaurants_counted, broadcast=True)
    enriched, silver_obs = _count(joined, "silver")
    write_by_day(enriched, path, replace="table", rebalance=not small)
    table = read_by_day(spark, path, _enriched_schema(orders))
    return SilverResult(table, silver_obs.get["rows"], orders_obs.get["rows"],
                        restaurants_obs.get["rows"], small)


@dataclass
class GoldResult:
    table: DataFrame
    rows: int


def build_gold(silver: DataFrame, path: str, late_after_mins: float | None = None) -> GoldResult:
    """Aggregate the enriched table into daily metrics, write by day, and read back."""
    metrics, obs = _count(restaurant_day(silver, late_after_mins=late_after_mins), "gold")
    write_by_day(metrics, path, replace="table", rebalance=True)
    return GoldResult(read_by_day(silver.sparkSession, path, schemas.GOLD), obs.get["rows"])


@dataclass
class RefreshResult:
    gold: DataFrame
    silver: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    preview_rows: list = field(default_factory=list)


def refresh_frames(orders: DataFrame, restaurants: DataFrame, silver_path: str,
                   gold_path: str, preview_n: int = 5,
                   broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> RefreshResult:
    """Run the whole refresh from typed feed frames; log the four layer counts and a
    preview; re-raise any error so a failed run never reports success."""
    try:
        silver = build_silver(orders, restaurants, silver_path, broadcast_limit_bytes)
        gold = build_gold(silver.table, gold_path)
        counts = {"orders": silver.orders_rows, "restaurants": silver.restaurants_rows,
                  "silver": silver.rows, "gold": gold.rows}
        for layer, rows in counts.items():
            log.info("layer %s: %d rows", layer, rows)
        sample = preview(gold.table, preview_n).collect()
        for row in sample:
            log.info("preview: %s", row.asDict())
        return RefreshResult(gold.table, silver.table, counts, sample)
    except Exception:
        log.exception("refresh failed")
        raise


def refresh(spark: SparkSession, orders_path, restaurants_path, silver_path: str,
            gold_path: str, preview_n: int = 5, fmt: str = "parquet",
            broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> RefreshResult:
    """Run the whole refresh from the raw feed files."""
    orders, restaurants = load_bronze(spark, orders_path, restaurants_path, fmt)
    return refresh_frames(orders, restaurants, silver_path, gold_path, preview_n,
                          broadcast_limit_bytes)


def layer_counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The four layer counts of one refresh as a DataFrame (layer, row_count)."""
    rows = [(layer, int(counts[layer])) for layer in ("orders", "restaurants", "silver", "gold")]
    return spark.createDataFrame(rows, "layer string, row_count bigint")
