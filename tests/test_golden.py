"""Expected results on the 15-order fixture, worked out by hand from the rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture import RESTAURANTS, orders_df, restaurants_df
from ordermart.operators import reports
from ordermart.operators.enrich import enrich_orders
from ordermart.operators.metrics import city_day, restaurant_day

D1, D2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)


@pytest.fixture(scope="module")
def silver(spark):
    return enrich_orders(orders_df(spark), restaurants_df(spark))


@pytest.fixture(scope="module")
def gold(silver):
    return restaurant_day(silver).cache()


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_keeps_every_order(silver):
    assert silver.count() == 15
    assert silver.columns[-3:] == ["dt", "restaurant_name", "cuisine"]
    row = silver.where("order_id = 14").first()
    assert row["dt"] is None and row["restaurant_name"] == "Wok Way"
    assert silver.where("order_id = 5").first()["dt"] == D1


def test_gold_rows(gold):
    got = _rows(gold, "dt", "restaurant_id", "restaurant_name", "city", "orders_delivered",
                "gmv", "avg_delivery_mins", "late_count")
    want = sorted([
        (D1, 1, "Spice Hut", "Delhi", 1, Decimal("50.00"), 30.0, 0),
        (D1, 1, "Spice Hut", "Pune", 3, Decimal("300.50"), 30.0, 1),
        (D1, 2, "Pasta Bar", "Pune", 1, Decimal("300.50"), 35.0, 0),
        (D1, 3, "Spice Hut", "Delhi", 1, Decimal("250.00"), 45.0, 1),
        (D1, 4, "Wok Way", "Delhi", 1, Decimal("120.00"), 15.5, 0),
        (D1, 5, "Taco Stop", "Delhi", 1, Decimal("80.00"), 25.0, 0),
        (D1, 99, None, "Pune", 1, Decimal("80.00"), 50.0, 1),
        (D2, 1, "Spice Hut", "Pune", 1, Decimal("60.00"), -5.0, 0),
        (D2, None, None, "Pune", 1, Decimal("40.00"), 31.0, 1),
        (None, 4, "Wok Way", "Delhi", 1, Decimal("10.00"), None, 0),
    ], key=repr)
    assert got == want
    pune = gold.where("dt = date'2026-04-01' and restaurant_id = 1 and city = 'Pune'").first()
    assert pune["late_rate"] == pytest.approx(1 / 3)
    assert gold.where(F.col("gmv") != F.col("gmv_rounded")).count() == 0


def test_city_day(silver):
    got = _rows(city_day(silver), "dt", "city", "active_restaurants", "total_orders",
                "total_gmv", "avg_delivery_time")
    assert got == sorted([
        (D1, "Pune", 3, 5, Decimal("681.00"), 36.25),
        (D1, "Delhi", 4, 4, Decimal("500.00"), 28.875),
        (D2, "Pune", 1, 2, Decimal("100.00"), 13.0),
        (None, "Delhi", 1, 1, Decimal("10.00"), None),
    ], key=repr)


def test_top_five_per_day_keeps_ties(gold):
    got = [tuple(r) for r in reports.top_restaurants_per_day(gold).collect()]
    # Rows are ordered by day then rank; rows tied on rank may come in any order.
    assert [(r[0], r[4]) for r in got] == [(D1, 1), (D1, 1), (D1, 3), (D1, 4), (D1, 5), (D1, 5),
                                           (D2, 1), (D2, 2), (None, 1)]
    assert sorted(got, key=repr) == sorted([
        (D1, "Spice Hut", "Pune", Decimal("300.50"), 1),
        (D1, "Pasta Bar", "Pune", Decimal("300.50"), 1),
        (D1, "Spice Hut", "Delhi", Decimal("250.00"), 3),
        (D1, "Wok Way", "Delhi", Decimal("120.00"), 4),
        (D1, "Taco Stop", "Delhi", Decimal("80.00"), 5),
        (D1, None, "Pune", Decimal("80.00"), 5),
        (D2, "Spice Hut", "Pune", Decimal("60.00"), 1),
        (D2, None, "Pune", Decimal("40.00"), 2),
        (None, "Wok Way", "Delhi", Decimal("10.00"), 1),
    ], key=repr)


def test_cuisine_reports(gold):
    lateness = {r["cuisine"]: (r["total_late_orders"], r["total_delivered"], r["late_rate_pct"])
                for r in reports.cuisine_lateness(gold).collect()}
    assert lateness == {None: (2, 2, 100.0), "Indian": (2, 6, 33.33), "Chinese": (0, 2, 0.0),
                        "Italian": (0, 1, 0.0), "Mexican": (0, 1, 0.0)}
    mean = {r["cuisine"]: r["avg_late_rate"] for r in reports.cuisine_mean_late_rate(gold).collect()}
    assert mean["Indian"] == pytest.approx(1 / 3) and mean[None] == 1.0


def test_city_dashboard_and_daily_summary(gold):
    dash = [tuple(r) for r in reports.city_dashboard(gold).collect()]
    assert dash == [("Pune", 3, 7, Decimal("781.00"), 28.2, 46.7),
                    ("Delhi", 4, 5, Decimal("510.00"), 28.9, 20.0)]
    daily = [tuple(r) for r in reports.daily_summary(gold).collect()]
    assert daily == [(D2, 1, 2, Decimal("100.00"), 13.0, 50.0),
                     (D1, 6, 9, Decimal("1181.00"), 32.9, 33.3),
                     (None, 1, 1, Decimal("10.00"), None, 0.0)]


def test_top_restaurants_by_name(gold):
    got = [tuple(r) for r in reports.top_restaurants(gold).collect()]
    assert got == [("Spice Hut", Decimal("660.50")), ("Pasta Bar", Decimal("300.50")),
                   ("Wok Way", Decimal("130.00")), (None, Decimal("120.00")),
                   ("Taco Stop", Decimal("80.00"))]


def test_latest_metrics_breaks_ties_by_key(gold):
    got = [tuple(r)[:3] for r in reports.latest_metrics(gold, k=3).collect()]
    assert got == [(D2, "Spice Hut", "Pune"), (D2, None, "Pune"), (D1, "Spice Hut", "Delhi")]


def test_repeated_dimension_key_multiplies(spark):
    dim = restaurants_df(spark, RESTAURANTS + [(5, "Taco Stop", "Mexican")])
    silver = enrich_orders(orders_df(spark), dim)
    assert silver.count() == 16
    taco = restaurant_day(silver).where("restaurant_id = 5").first()
    assert (taco["orders_delivered"], taco["gmv"]) == (2, Decimal("160.00"))


def test_weighting_differs_when_order_4_is_late(spark):
    from fixture import ORDERS
    rows = [r if r[0] != 4 else r[:7] + (1,) for r in ORDERS]
    gold = restaurant_day(enrich_orders(orders_df(spark, rows), restaurants_df(spark)))
    weighted = {r["cuisine"]: r["late_rate_pct"] for r in reports.cuisine_lateness(gold).collect()}
    mean = {r["cuisine"]: r["avg_late_rate"] for r in reports.cuisine_mean_late_rate(gold).collect()}
    assert weighted["Indian"] == 50.0
    assert mean["Indian"] == pytest.approx(7 / 12)


def test_late_threshold_counts_by_duration(spark, silver):
    late = restaurant_day(silver, late_after_mins=30).agg(F.sum("late_count")).first()[0]
    flag = restaurant_day(silver).agg(F.sum("late_count")).first()[0]
    assert (late, flag) == (5, 4)


def test_half_up_rounding_of_pct(spark):
    from ordermart.functions import half_up_ratio
    row = spark.range(1).select(half_up_ratio(F.lit(1), F.lit(32)).alias("a"),
                                half_up_ratio(F.lit(1), F.lit(8), places=1).alias("b")).first()
    assert (row["a"], row["b"]) == (3.13, 12.5)
