"""Measures of the approximate and learned jobs against exact or baseline answers."""

from __future__ import annotations

import math

import duckdb
import numpy as np


def _con(tables_dir: str):
    con = duckdb.connect()
    for t in ("delivery_orders", "restaurants", "restaurant_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute("""CREATE VIEW latest AS SELECT * FROM delivery_orders
                   QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1""")
    return con


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Area under the ROC curve with ties counted half (Mann-Whitney)."""
    order = np.argsort(scores, kind="mergesort")
    s, y = scores[order], labels[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def classifier_quality(tables_dir: str, predictions) -> tuple[float, float, int]:
    """(model AUC, baseline AUC, test rows); baseline = city late share in training."""
    con = _con(tables_dir)
    rows = con.execute("""
      WITH r AS (SELECT order_id, city, late_delivery AS y, order_id % 5 = 0 AS test FROM latest
                 WHERE status = 'DELIVERED' AND late_delivery IN (0, 1) AND order_ts IS NOT NULL),
      b AS (SELECT city, avg(y) AS share FROM r WHERE NOT test GROUP BY city)
      SELECT r.order_id, r.y, coalesce(b.share, (SELECT avg(y) FROM r WHERE NOT test))
      FROM r LEFT JOIN b ON r.city IS NOT DISTINCT FROM b.city WHERE r.test""").fetchall()
    pred = dict(predictions)
    y = np.array([r[1] for r in rows], dtype=float)
    base = np.array([r[2] for r in rows], dtype=float)
    model = np.array([pred[r[0]] for r in rows], dtype=float)
    return auc(y, model), auc(y, base), len(rows)


def regressor_quality(tables_dir: str, predictions) -> tuple[float, float, int]:
    """(model MAE, city-median MAE, test rows)."""
    con = _con(tables_dir)
    rows = con.execute("""
      WITH r AS (SELECT order_id, city, date_diff('second', order_ts, delivered_ts) / 60.0 AS m,
                        order_id % 5 = 0 AS test FROM latest
                 WHERE status = 'DELIVERED' AND order_ts IS NOT NULL AND delivered_ts IS NOT NULL),
      l AS (SELECT * FROM r WHERE m BETWEEN 0 AND 180),
      b AS (SELECT city, median(m) AS med FROM l WHERE NOT test GROUP BY city)
      SELECT l.order_id, l.m, b.med FROM l LEFT JOIN b ON l.city IS NOT DISTINCT FROM b.city
      WHERE l.test""").fetchall()
    pred = dict(predictions)
    m = np.array([r[1] for r in rows], dtype=float)
    base = np.array([r[2] if r[2] is not None else np.median(m) for r in rows], dtype=float)
    model = np.array([pred[r[0]] for r in rows], dtype=float)
    return float(np.mean(np.abs(model - m))), float(np.mean(np.abs(base - m))), len(rows)


def forecast_quality(tables_dir: str, forecasts) -> tuple[float, float, int]:
    """(model WAPE, last-week WAPE, cities) over cities with >= 100 orders per training day."""
    con = _con(tables_dir)
    rows = con.execute("""
      WITH s AS (SELECT city, CAST(order_ts AS DATE) AS d, count(*) AS n FROM delivery_orders
                 WHERE status = 'DELIVERED' AND order_ts IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2),
      lo AS (SELECT min(d) AS d0 FROM s),
      big AS (SELECT city FROM s, lo WHERE s.d <= DATE '2026-04-23' GROUP BY city, d0
              HAVING sum(n) / (DATE '2026-04-23' - d0 + 1) >= 100)
      SELECT t.city, t.d, t.n, coalesce(p.n, 0) FROM s t LEFT JOIN s p ON p.city = t.city AND p.d = t.d - 7
      WHERE t.d BETWEEN DATE '2026-04-24' AND DATE '2026-04-30' AND t.city IN (SELECT city FROM big)""").fetchall()
    fc = {(c, d): v for c, d, v in forecasts}
    actual = sum(r[2] for r in rows)
    if not rows:
        return math.nan, math.nan, 0
    model = sum(abs(fc[(r[0], r[1])] - r[2]) for r in rows) / actual
    naive = sum(abs(r[3] - r[2]) for r in rows) / actual
    return model, naive, len({r[0] for r in rows})
