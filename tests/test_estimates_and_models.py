"""Approximate, sampled and learned jobs checked against exact or baseline answers."""

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

import quality
from ordermart.operators.sketches import heavy_hitters
from ordermart.plans import estimates, models

FOLDERS = ["sf0.01", "odd"]


def _exact(tables, sql):
    con = duckdb.connect()
    for t in ("delivery_orders", "restaurants", "restaurant_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_ten_percent_or_two(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {(r[0], r[1]): r[2] for r in
           estimates.approx_distinct_restaurants_by_city_day(spark, tables).collect()}
    exact = {(r[0], r[1]): r[2] for r in _exact(tables, """
        SELECT CAST(order_ts AS DATE), city, count(DISTINCT restaurant_id) FROM delivery_orders
        WHERE status = 'DELIVERED' GROUP BY 1, 2""")}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.1 * v, 2), (k, got[k], v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    values = defaultdict(list)
    for city, m in _exact(tables, """
        SELECT city, date_diff('second', order_ts, delivered_ts) / 60.0 FROM delivery_orders
        WHERE status = 'DELIVERED' AND order_ts IS NOT NULL AND delivered_ts IS NOT NULL"""):
        values[city].append(float(m))
    rows = estimates.approx_delivery_time_quantiles_by_city(spark, tables).collect()
    assert {r["city"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["city"]])
        n = len(vals)
        assert r["deliveries"] == n
        for p, got in ((0.5, r["approx_p50"]), (0.9, r["approx_p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-9]
            assert ranks, (r["city"], got)
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    counts = dict(_exact(tables, """SELECT restaurant_id, count(*) FROM delivery_orders
        WHERE status = 'DELIVERED' AND restaurant_id IS NOT NULL GROUP BY 1"""))
    n = sum(counts.values())
    got = {r[0]: r[1] for r in estimates.approx_top_restaurants_by_orders(spark, tables).collect()}
    for rid, c in counts.items():
        if c >= 0.01 * n:
            assert rid in got
        if c < 0.005 * n:
            assert rid not in got
    for rid, est in got.items():
        assert abs(est - counts[rid]) <= 0.001 * n


def test_sampled_means_are_close_for_large_cities(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = estimates.sampled_order_value_by_city(spark, tables).collect()
    exact = {r[0]: (r[1], r[2]) for r in _exact(tables, """SELECT city, count(*), avg(order_value)
        FROM delivery_orders WHERE status = 'DELIVERED' AND order_value IS NOT NULL GROUP BY 1""")}
    for r in rows:
        pop, mean = exact[r["city"]]
        if pop >= 20000:
            assert abs(r["sample_rows"] - 0.02 * pop) <= 0.2 * 0.02 * pop
            assert abs(r["est_mean_value"] - float(mean)) <= 0.1 * float(mean)


@pytest.mark.parametrize("folder", FOLDERS)
def test_kmeans_is_a_fixed_point(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    out = models.restaurant_kmeans_segments(spark, tables)
    from ordermart.operators import analytics
    from ordermart.operators.models import segment_features
    from ordermart.sources.feeds import load_feeds
    feats = {r["restaurant_id"]: [r["f1"], r["f2"], r["f3"], r["f4"]] for r in
             segment_features(analytics.restaurant_lifetime_metrics(load_feeds(spark, tables).orders)).collect()}
    rows = out.collect()
    assert {r["restaurant_id"] for r in rows} == set(feats)
    centres = {}
    members = defaultdict(list)
    for r in rows:
        centres[r["segment"]] = np.array([r["c1"], r["c2"], r["c3"], r["c4"]])
        members[r["segment"]].append(np.array(feats[r["restaurant_id"]]))
    assert len(centres) == 5
    for seg, pts in members.items():
        assert np.allclose(np.mean(pts, axis=0), centres[seg], atol=1e-6)
    for r in rows:
        x = np.array(feats[r["restaurant_id"]])
        own = np.sum((x - centres[r["segment"]]) ** 2)
        assert all(own <= np.sum((x - c) ** 2) + 1e-6 for c in centres.values())


def _union_find_components(tables):
    names = _exact(tables, """SELECT restaurant_id, name FROM restaurants UNION
        SELECT restaurant_id, name FROM restaurant_changes WHERE op = 'UPSERT' AND name IS NOT NULL""")
    ids = {r[0] for r in _exact(tables, "SELECT restaurant_id FROM restaurants UNION SELECT restaurant_id FROM restaurant_changes")}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for rid, name in names:
        if name in first:
            a, b = find(rid), find(first[name])
            parent[max(a, b)] = min(a, b)
        else:
            first[name] = rid
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_model_quality_bars(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    clf = [(r[0], r[1]) for r in models.late_delivery_classifier(spark, tables).collect()]
    model_auc, base_auc, n = quality.classifier_quality(tables, clf)
    assert n >= 10000 and model_auc >= base_auc + 0.01
    assert all(0.0 <= p <= 1.0 for _, p in clf)
    reg = [(r[0], r[1]) for r in models.delivery_minutes_regressor(spark, tables).collect()]
    mae, base_mae, n = quality.regressor_quality(tables, reg)
    assert n >= 10000 and mae <= 0.987 * base_mae
    fc = [(r[0], r[1], r[2]) for r in models.daily_orders_forecast(spark, tables).collect()]
    wape, naive, cities = quality.forecast_quality(tables, fc)
    assert cities > 0 and wape <= naive + 0.01
    assert all(v >= 0 for *_, v in fc)


def test_forecast_covers_weekdays_without_history(spark):
    from ordermart.operators.models import seasonal_forecast
    day = dt.date(2026, 4, 23)
    series = spark.createDataFrame([("A", day, 8), ("A", day - dt.timedelta(1), 4), ("B", day + dt.timedelta(1), 5)],
                                   "city string, day date, delivered_orders long")  # made up for the test
    got = {(r.city, r.day): r.forecast_orders for r in seasonal_forecast(series, day).collect()}
    assert len(got) == 14 and got["A", day + dt.timedelta(7)] == 8 and got["A", day + dt.timedelta(1)] == 6
    assert all(v == 0 for (city, _), v in got.items() if city == "B")


def test_heavy_hitters_among_more_ids_than_counters(spark):
    # 200,000 made-up rows: ids 1 to 3 hold 10%, 2% and 1% of them, and 174,000 ids one each.
    ids = spark.range(200_000).selectExpr(
        "CASE WHEN id % 100 < 10 THEN 1 WHEN id % 100 < 12 THEN 2 WHEN id % 100 < 13 THEN 3 ELSE id + 10 END "
        "AS restaurant_id")
    got = {r.restaurant_id: r.est_orders for r in heavy_hitters(ids.repartition(8), counters=5000).collect()}
    assert set(got) == {1, 2, 3}
    assert all(abs(got[i] - n) <= 200 for i, n in ((1, 20_000), (2, 4_000), (3, 2_000)))
    assert heavy_hitters(ids.limit(0)).collect() == []
