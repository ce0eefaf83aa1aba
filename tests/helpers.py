"""Comparing Spark results with DuckDB results, order-insensitively."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

SHOP_TABLES = ["users", "bank_cards", "catalogs", "products", "waiting_list", "shop_orders", "orders_products",
               "purchases", "users_purchases", "pickup_points", "storehouses_products", "reviews",
               "storehouses", "orders_storehouses", "price_changes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_rows, duck_rows_, label=""):
    assert len(spark_rows) == len(duck_rows_), f"{label}: {len(spark_rows)} rows vs {len(duck_rows_)}"
    for a, b in zip(spark_rows, duck_rows_):
        assert len(a) == len(b), f"{label}: width {a} vs {b}"
        for x, y in zip(a, b):
            if x[0] == "f" and y[0] in ("f", "d", "i") and x[1] is not None and y[1] is not None:
                assert math.isclose(float(x[1]), float(y[1]), rel_tol=1e-9, abs_tol=1e-6), f"{label}: {a} vs {b}"
            elif x[0] == "d" and y[0] == "d":
                assert decimal.Decimal(x[1]) == decimal.Decimal(y[1]), f"{label}: {a} vs {b}"
            else:
                assert x == y, f"{label}: {a} vs {b}"
