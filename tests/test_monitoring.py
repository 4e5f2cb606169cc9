"""Clean tables, drift, late-rate drivers and nowcasts. All orders are made up unless read from tables."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions import day_of, delivered
from ordermart.operators.cleaning import clean_texts, one_row_per_restaurant, usual_spellings
from ordermart.operators.drift import drop_drift, late_rate_drivers
from ordermart.operators.nowcast import order_day_nowcast
from ordermart.operators.versions import latest_versions
from ordermart.plans import monitoring, movements

START = dt.datetime(2026, 3, 1, 12)


def order(number, received, status="DELIVERED", value="10.00", ordered=START, city="A", drop="2-3-2026",
          restaurant=1, late=0):
    return (number, restaurant, city, ordered, None, status, value and Decimal(value), late, None, None, drop, received)


def test_spellings_and_restaurant_rows(spark):
    rows = [(1, "b", "x"), (1, "a", None), (1, "a", "y"), (2, None, "z"), (3, "c", None)]
    restaurants = spark.createDataFrame(rows, "restaurant_id long, name string, cuisine string")
    assert {tuple(r) for r in one_row_per_restaurant(restaurants).collect()} == {(1, "a", "y"), (2, None, "z"), (3, "c", None)}
    texts = [("Ab ", "Thai", " n "), ("ab", "thai", None), ("AB", "THAI", "n"), ("ab", "THAI", "n"), ("C", None, "n"), (None, "", "n")]
    orders = spark.createDataFrame([(*t, " placed", "card ") for t in texts],
                                   "city string, cuisine string, restaurant_name string, status string, payment_method string")
    got = clean_texts(orders, usual_spellings(orders)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(c, k, n, "PLACED", "CARD") for c, k, n in [("ab", "THAI", "n"), ("ab", "THAI", None), ("ab", "THAI", "n"),
                                                     ("ab", "THAI", "n"), ("C", None, "n"), (None, "", "n")]], key=str)


def test_clean_value_agrees_with_the_reconciliation(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    clean = monitoring.clean_refresh(spark, tables, str(tmp_path))
    days = {r.dt: r.v for r in clean.where(delivered()).groupBy("dt").agg(F.sum("order_value").alias("v")).collect()}
    for r in movements.gmv_reconciliation(spark, tables).collect():
        assert r.clean_gmv == (days.get(r.dt) or 0)
    metrics = spark.read.parquet(f"{tmp_path}/metrics")
    assert metrics.agg(F.sum("orders_delivered")).first()[0] == clean.where(delivered()).count()


def test_drift_is_nothing_for_equal_drops_and_all_for_disjoint_ones(spark):
    rows = [order(i, START, city=city, drop=drop, value=value) for i, (drop, city, value) in enumerate(
        [("1-3-2026", "A", "1.00"), ("2-3-2026", "A", "1.00"), ("2-3-2026", "A", "1.00"), ("11-3-2026", None, "2.00"),
         ("12-3-2026", "A", None), ("no date", "A", "1.00")])]
    got = {(r.drop_date.day, r.column_name): r for r in drop_drift(spark.createDataFrame(rows, schemas.ORDERS)).collect()}
    assert len(got) == 18 and {d for d, _ in got} == {2, 11, 12}
    assert got[2, "city"].drift == got[2, "order_value"].drift == 0 and got[2, "delivery_mins"].drift is None
    assert got[11, "city"].drift == got[11, "order_value"].drift == 1
    assert got[12, "city"].drift == pytest.approx(0.25) and got[12, "order_value"].drift is None
    assert (got[12, "city"].drop_rows, got[12, "city"].baseline_rows) == (1, 4)


def test_drivers_add_up_and_tell_slower_from_shifted(spark):
    week = dt.timedelta(days=7)
    rows = []
    for city, before, after in [("slower", [(1, 4, 1), (2, 4, 1)], [(1, 4, 2), (2, 4, 2)]),
                                ("shifted", [(1, 4, 4), (2, 4, 0)], [(1, 6, 6), (2, 2, 0)]),
                                (None, [(1, 4, 2)], [(None, 4, 3)])]:
        for start, part in ((START, before), (START + week, after)):
            rows += [order(0, START, city=city, ordered=start, restaurant=r, late=int(i < late))
                     for r, n, late in part for i in range(n)]
    rows.append(order(0, START, city="slower", ordered=START + 3 * week))
    got = {r.city: r for r in late_rate_drivers(spark.createDataFrame(rows, schemas.ORDERS)).collect()}
    assert len(got) == 3 and {r.week for r in got.values()} == {dt.date(2026, 3, 2)}
    assert (got["slower"].from_service, got["slower"].from_mix) == pytest.approx((0.25, 0))
    assert (got["shifted"].from_service, got["shifted"].from_mix) == pytest.approx((0, 0.25))
    for r in got.values():
        assert r.from_service + r.from_mix == pytest.approx(r.late_rate - r.prev_late_rate)


def test_nowcast_knows_only_what_had_arrived(spark):
    rng, rows, day = random.Random(5), [], dt.timedelta(days=1)
    for i in range(1500):
        ordered = START + rng.randrange(30) * day
        received = ordered + rng.choice([0, 1, 1, 1, 4, 9]) * day
        rows.append(order(i, received, rng.choice(["DELIVERED", "PLACED"]), rng.choice(["3.00", None]), ordered, rng.choice(["A", None])))
        if rng.random() < 0.3:
            rows.append(order(i, received + rng.randrange(1, 5) * day, rng.choice(["DELIVERED", "CANCELLED"]), "5.00", ordered, "A"))
    first, last = START.date() + 21 * day, START.date() + 29 * day

    def figures(evening):
        latest = {r[0]: r for r in sorted(rows, key=lambda r: r[-1]) if r[-1].date() <= evening}
        out = defaultdict(lambda: [0, Decimal(0)])
        for r in latest.values():
            if r[5] == "DELIVERED":
                for city in (r[2], "all"):
                    out[city, r[3].date()][0] += 1
                    out[city, r[3].date()][1] += r[6] or 0
        return out

    known = {first + i * day: figures(first + i * day) for i in range(9)}
    got = order_day_nowcast(spark.createDataFrame(rows, schemas.ORDERS), first, last).collect()
    assert {(r.report_day, r.city, r.dt): [r.known_orders, r.known_gmv] for r in got} == {
        (evening, city, d): v for evening, days in known.items() for (city, d), v in days.items()
        if city != "all" and 1 <= (evening - d).days <= 7}
    evening, old = last, [last - i * day for i in range(11, 22)]
    now = sum(known[evening]["all", d][0] for d in old)
    then = sum(figures(d + 2 * day)["all", d][0] for d in old)
    some = [r for r in got if r.report_day == evening and r.dt == evening - 2 * day]
    assert some and all(r.expected_orders == pytest.approx(r.known_orders * now / then) for r in some)


def test_nowcast_halves_the_error_of_known_figures(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    orders = spark.read.parquet(f"{tables}/delivery_orders.parquet")
    final = (latest_versions(orders.select("order_id", "ingested_at", "order_ts", "city", "status", "order_value"))
             .where(delivered()).groupBy(F.col("city").alias("c"), day_of().alias("d"))
             .agg(F.count("*").alias("orders"), F.sum("order_value").alias("gmv")))
    rows = monitoring.order_day_nowcast(spark, tables).where("known_orders >= 100")
    joined = rows.join(final, F.col("city").eqNullSafe(F.col("c")) & (F.col("dt") == F.col("d")))
    error = joined.agg(F.count("*").alias("n"), *(
        F.sum(F.abs(F.col(f"{kind}_{figure}") - F.col(figure))).cast("double").alias(f"{kind}_{figure}")
        for kind in ("known", "expected") for figure in ("orders", "gmv"))).first()
    print(error)
    assert error.n >= 1000
    assert error.expected_orders <= error.known_orders / 2 and error.expected_gmv <= error.known_gmv / 2
