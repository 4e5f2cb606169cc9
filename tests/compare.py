"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEED_TABLES = ("delivery_orders", "restaurants", "restaurant_changes")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in rows]


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False,
                places: int = 6) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    want = normalise(expected, places)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}"


def assert_sorted(df, keys: list[tuple[str, bool]]) -> None:
    """Rows follow ``keys`` ((column, descending) pairs), NULLs last in both directions."""
    def sort_key(row):
        out = []
        for col, desc in keys:
            v = row[col]
            if v is None:
                out.append((1, 0))
            else:
                out.append((0, _neg(v) if desc else v))
        return out

    rows = df.collect()
    keyed = [sort_key(r) for r in rows]
    assert keyed == sorted(keyed), "rows are not in the stated order"


def _neg(v):
    import datetime as _dt
    import decimal as _dec
    if isinstance(v, (int, float, _dec.Decimal)):
        return -v
    if isinstance(v, _dt.date):
        return -v.toordinal()
    raise TypeError(type(v))
