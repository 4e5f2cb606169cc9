"""Export of the daily metrics to a JDBC warehouse and to the catalog warehouse.

The JDBC target is an in-memory Derby database inside the Spark JVM: it needs no server
and only this test process sees it.
"""

import uuid
from decimal import Decimal

from fixture import orders_df, restaurants_df
from ordermart.operators.enrich import enrich_orders
from ordermart.operators.metrics import restaurant_day
from ordermart.plans.export import export_daily_metrics


def _gold(spark):
    return restaurant_day(enrich_orders(orders_df(spark), restaurants_df(spark)))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_jdbc_export_replaces_the_table(spark):
    url = f"jdbc:derby:memory:wh{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    gold = _gold(spark)
    export_daily_metrics(gold, "DAILY_METRICS", jdbc_url=url, properties=props, num_partitions=2)
    export_daily_metrics(gold, "DAILY_METRICS", jdbc_url=url, properties=props, num_partitions=2)
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "DAILY_METRICS") \
        .options(**props).load()
    assert back.count() == 10
    totals = back.agg({"GMV": "sum"}).first()[0]
    assert Decimal(totals) == Decimal("1291.00")


def test_catalog_export_replaces_days(spark):
    from pyspark.sql import functions as F
    table = f"checks_wh.metrics_{uuid.uuid4().hex[:8]}"
    gold = _gold(spark)
    qualified = export_daily_metrics(gold, table)
    assert _rows(spark.table(qualified).select(*gold.columns)) == _rows(gold)
    one_day = gold.where(F.col("dt") == F.lit("2026-04-02").cast("date")).withColumn(
        "late_count", F.lit(0).cast("bigint"))
    export_daily_metrics(one_day, table, replace="days")
    after = spark.table(qualified)
    assert after.count() == 10
    assert after.where("dt = date'2026-04-02'").agg({"late_count": "sum"}).first()[0] == 0
    assert after.where("dt = date'2026-04-01'").agg({"late_count": "sum"}).first()[0] == 3
