"""Per-key sequences and ranks on small rows made up for the tests, checked against
brute-force answers."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import types as T

from ordermart.operators.analytics import rank_desc_in_group
from ordermart.operators.series import active_streaks, order_bursts

T0 = dt.datetime(2026, 4, 1, 10, 50, 0)


def _bursts_brute(rows, quiet):
    out = []
    by_key = {}
    for k, ts in rows:
        by_key.setdefault(k, []).append(ts)
    for k, tss in by_key.items():
        tss.sort()
        start = prev = tss[0]
        n = 1
        for ts in tss[1:]:
            if ts - prev > quiet:
                out.append((k, start, prev, n))
                start, n = ts, 0
            prev = ts
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_bursts_split_on_gaps_longer_than_thirty_minutes(spark):
    m = dt.timedelta(minutes=1)
    rows = [
        (1, T0), (1, T0 + 30 * m),                                   # exactly 30: same burst
        (1, T0 + 60 * m + dt.timedelta(microseconds=1)),             # 30 min + 1 us: new burst
        (1, T0 + 80 * m), (1, T0 + 80 * m),                          # two orders at one instant
        (2, dt.datetime(2026, 4, 1, 23, 50)), (2, dt.datetime(2026, 4, 2, 0, 10)),  # over midnight
        (3, T0),
    ]
    random.seed(4)
    base = dt.datetime(2026, 4, 3, 0, 0)
    for _ in range(300):                                             # random times, many hours
        rows.append((4, base + dt.timedelta(seconds=random.randint(0, 36 * 3600))))
    df = spark.createDataFrame(rows, T.StructType([T.StructField("restaurant_id", T.LongType()),
                                                   T.StructField("order_ts", T.TimestampNTZType())]))
    got = sorted(tuple(r) for r in order_bursts(df).collect())
    assert got == _bursts_brute(rows, dt.timedelta(minutes=30))
    assert [g for g in got if g[0] == 1] == [(1, T0, T0 + 30 * m, 2),
                                             (1, T0 + 60 * m + dt.timedelta(microseconds=1), T0 + 80 * m, 3)]


def test_streaks_are_maximal_runs(spark):
    days = [dt.date(2026, 4, d) for d in (1, 2, 3, 5, 7, 8)]
    df = spark.createDataFrame([(9, d) for d in days], "restaurant_id long, day date")
    got = sorted(tuple(r) for r in active_streaks(df).collect())
    assert got == [(9, dt.date(2026, 4, 1), dt.date(2026, 4, 3), 3),
                   (9, dt.date(2026, 4, 5), dt.date(2026, 4, 5), 1),
                   (9, dt.date(2026, 4, 7), dt.date(2026, 4, 8), 2)]


def test_banded_rank_equals_count_of_greater_values(spark):
    random.seed(9)
    rows = []
    for city in ("A", "B"):
        for rid in range(400):
            value = random.choice([0, 0, 1, 5, 5, 100, 2500]) + random.randint(0, 3) * 1000
            rows.append((city, rid, Decimal(value) / 100))
    df = spark.createDataFrame(rows, "city string, restaurant_id long, gmv decimal(38,2)")
    got = {(r["city"], r["restaurant_id"]): r["rank_in_city"]
           for r in rank_desc_in_group(df, "city", "gmv", "rank_in_city").collect()}
    for city, rid, value in rows:
        expected = 1 + sum(1 for c, _, v in rows if c == city and v > value)
        assert got[(city, rid)] == expected


def test_percentiles_and_medians_equal_brute_force(spark):
    import math
    from pyspark.sql import functions as F
    from ordermart.operators.analytics import median_by, percentiles_by
    random.seed(21)
    rows = [(g, random.choice([-300, -1, 0, 0, 1, 59, 60, 61, 1800, 86400]) + random.randint(-5, 5) * 7)
            for g in ("x", "y", None) for _ in range(random.randint(1, 500))]
    df = spark.createDataFrame(rows, "g string, v long")
    pct = {r["g"]: r for r in percentiles_by(df, "g", F.col("v"), {"p50": 50, "p90": 90}).collect()}
    med = {r["g"]: r["m"] for r in median_by(df, "g", F.col("v"), "n", "m").collect()}
    for g in ("x", "y", None):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert pct[g]["n"] == n
        assert pct[g]["p50"] == vals[math.ceil(0.5 * n) - 1]
        assert pct[g]["p90"] == vals[math.ceil(0.9 * n) - 1]
        middle = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert med[g] == middle
