"""Compare Spark results with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["raw_customers", "raw_products", "raw_orders", "raw_events", "customer_feed", "product_feed",
          "order_feed", "event_feed", "country_regions", "pipeline_runs"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int,)):
        return ("num", decimal.Decimal(v).normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", round(v, 6))
    return ("v", v)


def rows_of_sql(folder: str, sql: str):
    con = duck(folder)
    return con.execute(sql).fetchall()


def multiset(rows):
    out = {}
    for r in rows:
        k = tuple(norm(v) for v in r)
        out[k] = out.get(k, 0) + 1
    return out


def diff(spark_rows, sql_rows, limit=5):
    a, b = multiset(spark_rows), multiset(sql_rows)
    only_a = [k for k in a if a[k] != b.get(k, 0)]
    only_b = [k for k in b if b[k] != a.get(k, 0)]
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)
