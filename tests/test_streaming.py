"""Streaming jobs stopped and started again over drop files built by the test."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.plans.storage import read_by_day
from ordermart.streaming import jobs


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, schemas.ORDERS).coalesce(1).write.parquet(folder)


# Order rows made up for the test.
def _row(order_id, ingested, status="DELIVERED", city="Pune", value="10.00", late=0, hour=12):
    day = dt.datetime(2026, 4, 1, hour, 5)
    return (order_id, 7, city, day, day + dt.timedelta(minutes=20), status, Decimal(value), late,
            "CARD", None, "2-4-2026", ingested)


def test_streams_resume_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    first = dt.datetime(2026, 4, 2, 1, 0)
    second = dt.datetime(2026, 4, 3, 1, 0)
    _drop(spark, [_row(1, first), _row(1, first), _row(2, first, status="PLACED"),
                  _row(3, first, city=None, late=1)], f"{root}/drops/0000")
    restaurants = spark.createDataFrame([(7, "Spice Hut", "Indian", "Pune", None, None)],
                                        schemas.RESTAURANTS)
    jobs.enrich_to_table(spark, f"{root}/drops", restaurants, f"{root}/silver", f"{root}/ck1")
    jobs.dedup_to_table(spark, f"{root}/drops", f"{root}/dedup", f"{root}/ck2")
    jobs.latest_status_to_table(spark, f"{root}/drops", f"{root}/latest", f"{root}/ck3", "l_t")
    jobs.hourly_gmv_to_table(spark, f"{root}/drops", f"{root}/hourly", f"{root}/ck4", "h_t")
    _drop(spark, [_row(2, second), _row(4, second, city=None, value="5.00", hour=13)],
          f"{root}/drops/0001")
    jobs.enrich_to_table(spark, f"{root}/drops", restaurants, f"{root}/silver", f"{root}/ck1")
    jobs.dedup_to_table(spark, f"{root}/drops", f"{root}/dedup", f"{root}/ck2")
    latest = jobs.latest_status_to_table(spark, f"{root}/drops", f"{root}/latest", f"{root}/ck3", "l_t")
    hourly = jobs.hourly_gmv_to_table(spark, f"{root}/drops", f"{root}/hourly", f"{root}/ck4", "h_t")
    assert read_by_day(spark, f"{root}/silver", schemas.SILVER).count() == 6
    assert spark.read.schema(schemas.ORDERS).parquet(f"{root}/dedup").count() == 5
    statuses = {r["order_id"]: r["status"] for r in latest.collect()}
    assert statuses == {1: "DELIVERED", 2: "DELIVERED", 3: "DELIVERED", 4: "DELIVERED"}
    cells = {(r["city"], r["window_start"].hour): (r["delivered_orders"], r["gmv"]) for r in hourly.collect()}
    assert cells == {("Pune", 12): (3, Decimal("30.00")), (None, 12): (1, Decimal("10.00")),
                     (None, 13): (1, Decimal("5.00"))}
    assert hourly.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_late_drops_are_kept_and_their_copies_are_not(spark):
    root = tempfile.mkdtemp(prefix="stream-late-")
    early, late = dt.datetime(2026, 4, 2, 1, 0), dt.datetime(2026, 4, 3, 1, 0)
    _drop(spark, [_row(1, late)], f"{root}/drops/0000")
    jobs.dedup_to_table(spark, f"{root}/drops", f"{root}/dedup", f"{root}/ck")
    _drop(spark, [_row(2, early), _row(2, early), _row(1, late)], f"{root}/drops/0001")
    jobs.dedup_to_table(spark, f"{root}/drops", f"{root}/dedup", f"{root}/ck")
    _drop(spark, [_row(2, early)], f"{root}/drops/0002")
    jobs.dedup_to_table(spark, f"{root}/drops", f"{root}/dedup", f"{root}/ck")
    stored = read_by_day(spark, f"{root}/dedup", jobs.DEDUPLICATED).collect()
    assert sorted((r.order_id, r.ingested_at) for r in stored) == [(1, late), (2, early)]


def test_copies_are_dropped_without_a_second_copy_of_the_batch(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("the batch was stored beside the table")

    monkeypatch.setattr(DataFrame, "checkpoint", refuse)
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    root, day = tempfile.mkdtemp(prefix="stream-once-"), dt.datetime(2026, 4, 2, 1, 0)
    _drop(spark, [_row(1, day), _row(1, day), _row(2, day)], f"{root}/drops/0000")
    jobs.dedup_to_table(spark, f"{root}/drops", f"{root}/dedup", f"{root}/ck")
    assert read_by_day(spark, f"{root}/dedup", jobs.DEDUPLICATED).count() == 2
