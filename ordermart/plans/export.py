"""Load the daily restaurant metrics into an analytical warehouse after a refresh.

Two targets:
* a JDBC database (``export_daily_metrics(..., jdbc_url=...)``): the table is replaced
  as a whole with ``truncate`` so its definition, grants and indexes stay; Spark writes
  from many tasks in parallel, ``num_partitions`` connections at most;
* a managed table in Spark's catalog (the default): written by day, so a refresh of
  some days can replace just those days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.common import DAILY_RESTAURANT_METRICS_SQL, daily_metrics

WAREHOUSE_DATABASE = "delivery_warehouse"


def export_daily_metrics(metrics: DataFrame, table: str, jdbc_url: str | None = None,
                         properties: dict[str, str] | None = None, num_partitions: int = 8,
                         replace: str = "table") -> str:
    """Write ``metrics`` to the warehouse table ``table``; returns where it went.

    ``replace`` is ``"table"`` (replace everything) or ``"days"`` (replace the days present,
    catalog target only; with a database it raises an error).
    """
    spark = metrics.sparkSession
    if jdbc_url is not None:
        if replace != "table":
            raise ValueError("a database table can only be replaced as a whole")
        writer = (metrics.coalesce(num_partitions).write.format("jdbc")
                  .option("url", jdbc_url).option("dbtable", table)
                  .option("truncate", "true").option("batchsize", 10000))
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.mode("overwrite").save()
        return f"{jdbc_url} {table}"
    database, _, name = table.rpartition(".")
    database = database or WAREHOUSE_DATABASE
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if replace == "days" and spark.catalog.tableExists(f"{database}.{name}"):
        with_mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            metrics.select(*spark.table(qualified).columns).write.insertInto(qualified, overwrite=True)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", with_mode)
    else:
        (metrics.hint("rebalance", "dt").write.mode("overwrite").format("parquet")
         .partitionBy("dt").saveAsTable(qualified))
    return qualified


def gold_export_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a feed folder's daily metrics into the catalog warehouse and read them back."""
    table = f"{WAREHOUSE_DATABASE}.daily_restaurant_metrics_{uuid.uuid4().hex[:8]}"
    metrics = daily_metrics(spark, tables_dir)
    qualified = export_daily_metrics(metrics, table)
    return spark.table(qualified).select(*metrics.columns)


GOLD_EXPORT_TO_WAREHOUSE_SQL = DAILY_RESTAURANT_METRICS_SQL
