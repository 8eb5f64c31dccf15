"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "store_rows", "india_orders", "us_order_docs", "fx_rates", "org_docs",
    "load_manifest", "landed_files", "session_log", "seller_sales", "page_visits",
    "staff", "customer", "orders", "lineitem", "part", "supplier", "nation", "region",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        p = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    if hasattr(v, "toJson"):
        return json.dumps(json.loads(v.toJson()), sort_keys=True)
    return str(v)


def _rows(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, source_dir: str, ordered: bool = False):
    """Return a list of differences (empty when the results match)."""
    got_cols = spark_df.columns
    got = spark_df.collect()
    con = duck(source_dir)
    rel = con.sql(sql)
    exp_cols = rel.columns
    exp = rel.fetchall()
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in exp_cols]:
        problems.append(f"columns {got_cols} != {exp_cols}")
        return problems
    if ordered:
        g = [tuple(norm(v) for v in r) for r in got]
        e = [tuple(norm(v) for v in r) for r in exp]
        if g != e:
            problems.append(f"ordered rows differ: got {g[:5]} expected {e[:5]}")
        return problems
    g, e = _rows(got), _rows(exp)
    if g != e:
        extra = list((g - e).items())[:5]
        missing = list((e - g).items())[:5]
        problems.append(
            f"rows differ: got {sum(g.values())} expected {sum(e.values())}; "
            f"extra {extra}; missing {missing}"
        )
    return problems
