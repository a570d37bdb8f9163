"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("activity_events", "purchase_events", "event_feed", "dw_products", "dw_daily_sales")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v.asDict(recursive=False).values())
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        return _canon(v.item())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_canon(x) for x in list(v))
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, float) else f"{x:.4f}")
                 for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_canon(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def same_value(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, tol=1e-6) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    left, right = sorted(rows_of(spark_pdf), key=_key), sorted(rows_of(duck_pdf), key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    bad = [(x, y) for x, y in zip(left, right) if not same_value(x, y, tol)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
