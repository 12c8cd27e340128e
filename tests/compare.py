"""Comparing a Spark result with rows from the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "order_header",
    "order_detail",
    "product",
    "product_subcategory",
    "cost_history",
    "stock_level",
    "territory",
    "special_offer",
    "vendor",
    "individual",
    "store_contact",
    "contact",
    "sales_target",
    "currency_rate",
    "order_settlement",
    "purchase_order",
    "events",
)


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with one view per raw table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, float) else round(v, 6))) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def mismatches(spark_rows, duck_rows, rel: float = 1e-9, abs_: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two bags of rows (order ignored); empty when equal."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    out = []
    for a, b in zip(left, right):
        if not _close(a, b, rel, abs_):
            out.append(f"spark {a} != sql {b}")
            if len(out) >= limit:
                break
    return out
