"""Moving figures against plain loops over a few orders, all made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from fixture import orders_df, restaurants_df
from ordermart import schemas
from ordermart.operators.metrics import restaurant_day
from ordermart.operators.enrich import enrich_orders
from ordermart.operators import movements
from ordermart.operators.movements import day_restatements, gmv_reconciliation, peak_open_orders
from ordermart.plans.movements import peak_open_orders_by_city

DAY = dt.timedelta(days=1)


def at(text):
    return dt.datetime.fromisoformat(text)


def plain_peaks(rows):
    """Count the open orders at every moment at which one opens, and at midnights."""
    out = {}
    for _, city, opened, closed in rows:
        if opened is None or closed is None or closed <= opened:
            continue
        midnight = dt.datetime.combine(opened.date(), dt.time()) + DAY
        moments = [opened]
        while midnight < closed:
            moments.append(midnight)
            midnight += DAY
        for moment in moments:
            n = sum(1 for _, c, a, b in rows if c == city and a and b and a <= moment < b)
            key = city, moment.date()
            if (-n, moment) < out.get(key, (0, moment)):
                out[key] = -n, moment
    return {(*key, -n, moment) for key, (n, moment) in out.items()}


def test_peaks_with_orders_over_midnight(spark):
    rows = [
        (1, "A", at("2026-04-01 23:50:00"), at("2026-04-02 00:10:00")),
        (2, "A", at("2026-04-01 23:55:00"), at("2026-04-02 00:00:00")),           # not open on the 2nd
        (3, "A", at("2026-04-02 00:10:00"), at("2026-04-05 12:00:00")),           # opens as the first closes
        (4, None, at("2026-04-01 10:00:00.000001"), at("2026-04-01 10:00:00.000002")),
        (5, "B", at("2026-04-01 10:00:00"), at("2026-04-01 10:00:00")), (6, "B", None, at("2026-04-01 10:00:00")),
        (7, "B", at("2026-04-01 10:00:00"), None), (8, "B", at("2026-04-01 10:00:00"), at("2026-04-01 09:00:00")),
    ]
    rng = random.Random(8)
    for i in range(400):
        opened = at("2026-03-01 00:00:00") + dt.timedelta(minutes=rng.randrange(4 * 1440))
        lasting = dt.timedelta(minutes=rng.choice([1, 30, 45, 60, 2000]))
        rows.append((100 + i, rng.choice("XY"), opened, opened + lasting))
    schema = "order_id long, city string, order_ts timestamp_ntz, delivered_ts timestamp_ntz"
    got = [tuple(r) for r in peak_open_orders(spark.createDataFrame(rows, schema)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_peaks(rows)
    assert ("A", dt.date(2026, 4, 4), 1, at("2026-04-04 00:00:00")) in got         # a day without events
    shared = peak_open_orders(spark.createDataFrame(rows, schema), 5)
    assert {tuple(r) for r in shared.collect()} == set(got)


def test_more_orders_are_shared_by_more_tasks(spark, tmp_path, monkeypatch):
    orders_df(spark).write.parquet(str(tmp_path / "delivery_orders.parquet"))
    monkeypatch.setattr(movements, "ORDERS_A_TASK", 2)
    plan = peak_open_orders_by_city(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("8), REPARTITION_BY_NUM") >= 2  # 15 orders, by order and by city and hour


def test_restatements_of_moved_and_cancelled_orders(spark):
    def version(order, received, status, value, ordered="2026-04-01 12:00:00", city="A"):
        return (order, 1, city, ordered and at(ordered), None, status, value and Decimal(value), 0, None, None,
                "1-4-2026", at(received))

    rows = [
        version(1, "2026-04-02 01:00:00", "DELIVERED", "10.00"),
        version(1, "2026-04-02 01:00:00", "DELIVERED", "10.00"),
        version(1, "2026-04-04 01:00:00", "CANCELLED", "10.00"),
        version(2, "2026-04-02 01:00:00", "PLACED", "5.00"), version(2, "2026-04-02 02:00:00", "DELIVERED", "5.00"),
        version(2, "2026-04-03 02:00:00", "DELIVERED", "7.00", ordered="2026-04-02 12:00:00"),
        version(3, "2026-04-03 02:00:00", "DELIVERED", None, ordered=None, city=None),
        version(4, "2026-04-03 02:00:00", "DELIVERED", "0.50"), version(4, "2026-04-05 02:00:00", "DELIVERED", "0.50"),
    ]
    got = {tuple(r) for r in day_restatements(spark.createDataFrame(rows, schemas.ORDERS)).collect()}
    april, d = (lambda n: dt.date(2026, 4, n)), Decimal
    assert got == {
        (april(2), april(1), "A", 2, d("15.00"), 2, d("15.00")),
        (april(3), april(1), "A", 0, d("-4.50"), 2, d("10.50")),
        (april(3), april(2), "A", 1, d("7.00"), 1, d("7.00")),
        (april(3), None, None, 1, d("0.00"), 1, d("0.00")),
        (april(4), april(1), "A", -1, d("-10.00"), 1, d("0.50")),
    }


def test_causes_add_up_to_the_clean_value(spark):
    orders = orders_df(spark).unionByName(orders_df(spark).limit(3))
    restaurants = restaurants_df(spark).unionByName(restaurants_df(spark).where("restaurant_id < 3"))
    rows = gmv_reconciliation(orders, restaurants).collect()
    assert {r.dt for r in rows} == {dt.date(2026, 4, 1), dt.date(2026, 4, 2), None}
    reported = Counter()
    for r in restaurant_day(enrich_orders(orders, restaurants, broadcast=True)).collect():
        reported[r.dt] += r.gmv or 0
    for r in rows:
        assert r.reported_gmv + r.key_fanout + r.copies + r.superseded + r.spelling == r.clean_gmv
        assert r.reported_gmv == reported[r.dt]
