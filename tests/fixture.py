"""A 15-order fixture whose rows each target one rule of the jobs.

All restaurants, orders and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordermart import schemas

RESTAURANTS = [
    (1, "Spice Hut", "Indian"),
    (2, "Pasta Bar", "Italian"),
    (3, "Spice Hut", "Indian"),
    (4, "Wok Way", "Chinese"),
    (5, "Taco Stop", "Mexican"),
    (6, "Quiet Cafe", "Cafe"),
]


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _v(text):
    return None if text is None else Decimal(text)


ORDERS = [
    (1, 1, "Pune", "2026-04-01 12:00:00", "2026-04-01 12:20:00", "DELIVERED", "100.00", 0),
    (2, 1, "Pune", "2026-04-01 13:00:00", "2026-04-01 13:40:00", "DELIVERED", "200.50", 1),
    (3, 1, "Pune", "2026-04-01 14:00:00", None, "DELIVERED", None, None),
    (4, 1, "Delhi", "2026-04-01 15:00:00", "2026-04-01 15:30:00", "DELIVERED", "50.00", 0),
    (5, 2, "Pune", "2026-04-01 23:50:00", "2026-04-02 00:25:00", "DELIVERED", "300.50", 0),
    (6, 2, "Pune", "2026-04-01 18:00:00", None, "CANCELLED", "999.00", 1),
    (7, 2, "Pune", "2026-04-01 19:00:00", "2026-04-01 19:10:00", "delivered", "999.00", 0),
    (8, 3, "Delhi", "2026-04-01 10:00:00", "2026-04-01 10:45:00", "DELIVERED", "250.00", 1),
    (9, 4, "Delhi", "2026-04-01 11:00:00.900", "2026-04-01 11:15:30.100", "DELIVERED", "120.00", 0),
    (10, 5, "Delhi", "2026-04-01 11:00:00", "2026-04-01 11:25:00", "DELIVERED", "80.00", 2),
    (11, 99, "Pune", "2026-04-01 20:00:00", "2026-04-01 20:50:00", "DELIVERED", "80.00", 1),
    (12, 1, "Pune", "2026-04-02 09:00:00", "2026-04-02 08:55:00", "DELIVERED", "60.00", 0),
    (13, None, "Pune", "2026-04-02 10:00:00", "2026-04-02 10:31:00", "DELIVERED", "40.00", 1),
    (14, 4, "Delhi", None, "2026-04-02 12:00:00", "DELIVERED", "10.00", 0),
    (15, 4, "Delhi", "2026-04-02 12:00:00", "2026-04-02 12:10:00", None, "500.00", 0),
]


def orders_df(spark, rows=ORDERS):
    full = [(oid, rid, city, _ts(o), _ts(d), st, _v(v), late, "CARD", None, "2-4-2026",
             dt.datetime(2026, 4, 2, 1, 0, 0))
            for oid, rid, city, o, d, st, v, late in rows]
    return spark.createDataFrame(full, schemas.ORDERS)


def restaurants_df(spark, rows=RESTAURANTS):
    full = [(rid, name, cuisine, "Pune", None, None) for rid, name, cuisine in rows]
    return spark.createDataFrame(full, schemas.RESTAURANTS)
