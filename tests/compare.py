"""Comparing a Spark result with a DuckDB reference result as multisets of rows.

Exact values (text, integers, decimals, dates, booleans) must be equal;
doubles are compared with a relative tolerance, since summation order
differs between engines.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict

import duckdb

TABLES = ("listing_scrapes", "lga_codes", "lga_suburbs", "census_g01", "census_g02")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _exact(v):
    if isinstance(v, float):
        return "~"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return decimal.Decimal(v)
    return v


def _floats(row):
    return [v for v in row if isinstance(v, float)]


def _close(a: float, b: float) -> bool:
    if math.isnan(a) and math.isnan(b):
        return True
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def diff(spark_rows, ref_rows) -> tuple[list, list]:
    """Rows only in the Spark result and rows only in the reference."""
    groups: dict[tuple, tuple[list, list]] = defaultdict(lambda: ([], []))
    for r in spark_rows:
        groups[tuple(_exact(v) for v in r)][0].append(tuple(r))
    for r in ref_rows:
        groups[tuple(_exact(v) for v in r)][1].append(tuple(r))
    only_spark, only_ref = [], []
    for left, right in groups.values():
        left = sorted(left, key=lambda r: [x if not math.isnan(x) else 0 for x in _floats(r)])
        right = sorted(right, key=lambda r: [x if not math.isnan(x) else 0 for x in _floats(r)])
        for a, b in zip(left, right):
            if not all(_close(x, y) for x, y in zip(_floats(a), _floats(b))):
                only_spark.append(a)
                only_ref.append(b)
        only_spark += left[len(right):]
        only_ref += right[len(left):]
    return only_spark, only_ref
