"""Comparing Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import math
import re

import duckdb

TABLES = ("film_records", "catalog_exports", "visit_hits")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def is_ordered(sql: str) -> bool:
    """Whether the outermost query of ``sql`` orders its rows."""
    tail = sql.strip().rsplit(")", 1)[-1]
    return re.search(r"\border\s+by\b", tail, re.IGNORECASE) is not None


def _same_value(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b if rel == 0 else math.isclose(a, b, rel_tol=rel)
    return a == b


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "NaN" if math.isnan(x) else f"{x:.6g}"
        out.append((x is None, str(type(x)), str(x)))
    return out


def assert_same(spark_rows, spark_cols, duck_rows, duck_cols, ordered: bool, rel: float = 0.0):
    """Same columns and rows; doubles equal exactly, or within ``rel`` when given."""
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same_value(u, v, rel) for u, v in zip(x, y)), (x, y)
