"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "bar_feed", "asset_list", "broker_accounts", "portfolio_specs", "universe_members",
    "holdings", "order_updates", "market_calendar",
)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "item"):
        return _canon(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def rows(df: pd.DataFrame, date_cols: set[str]) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for name, v in zip(df.columns, rec):
            c = _canon(v)
            if name in date_cols and isinstance(c, str) and len(c) > 10:
                c = c[:10]
            row.append(c)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b, rtol=1e-7, atol=1e-8):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, name: str) -> None:
    s = spark_df.toPandas()
    assert list(s.columns) == list(duck_df.columns), f"{name}: columns {list(s.columns)} != {list(duck_df.columns)}"
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    a = sorted(rows(s, date_cols), key=_key)
    b = sorted(rows(duck_df, date_cols), key=_key)
    assert len(a) == len(b), f"{name}: {len(a)} rows from Spark, {len(b)} from SQL"
    for i, (x, y) in enumerate(zip(a, b)):
        for col, u, v in zip(s.columns, x, y):
            assert _close(u, v), f"{name}: row {i} column {col}: {u!r} != {v!r}\n{x}\n{y}"
