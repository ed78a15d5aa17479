"""Shared test helpers: DuckDB over the same Parquet tables, and frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["instruments", "price_bars", "quote_ticks", "news_items", "fetched_payloads", "macro_series",
          "macro_observations"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], pd.Timestamp):
            out[c] = pd.to_datetime(s)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                        abs_tol: float = 1e-9) -> None:
    a = _norm(actual)
    e = _norm(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), (len(a), len(e))
    a = a.sort_values(keys).reset_index(drop=True)
    e = e.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            xn = x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT or (not isinstance(x, (list, dict)) and pd.isna(x))
            yn = y is None or (isinstance(y, float) and math.isnan(y)) or y is pd.NaT or (not isinstance(y, (list, dict)) and pd.isna(y))
            if xn or yn:
                assert xn and yn, (c, i, x, y, a.loc[i, keys].tolist())
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y, a.loc[i, keys].tolist())
            else:
                assert x == y, (c, i, x, y, a.loc[i, keys].tolist())
