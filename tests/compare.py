"""Result comparison used by the tests: two tables are equal as multisets of rows, with
doubles compared to a relative tolerance and NaN equal to NaN."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["weather_hourly", "weather_raw", "medical_raw", "indicator_raw", "product_raw", "registry_payloads",
          "articles_raw", "web_pages", "data_resource", "resource_changes", "content_category", "resource_category"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names, coerce_float=False).astype(object)


def spark_result(df) -> pd.DataFrame:
    """Collect a Spark DataFrame keeping NULL and NaN apart (no pandas type coercion)."""
    rows = df.collect()
    return pd.DataFrame.from_records([tuple(r) for r in rows], columns=df.columns, coerce_float=False).astype(object)


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day))
    if isinstance(v, np.ndarray):
        return ("list", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def _key(row):
    return tuple((t[0], str(t[1:])) if t[0] != "num" else (t[0], round(t[1], 6)) for t in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _missing_to_none(v):
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(_missing_to_none(v)) for v in rec))
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None, rel: float = 1e-9):
    columns = columns or list(expected.columns)
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row differs:\n  got      {x}\n  expected {y}"
