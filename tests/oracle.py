"""Run reference SQL with DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over views named after the Parquet tables in ``folder``."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW \"{table}\" AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')"
            )
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("float", round(v, 6))
    if isinstance(v, int):
        return ("num", str(Decimal(v)))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(spark_result, duck_result, ordered: bool = False) -> None:
    """Same columns and the same multiset (or sequence) of rows."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d
        return
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert not only_s and not only_d, f"spark only: {only_s}\nduckdb only: {only_d}"
