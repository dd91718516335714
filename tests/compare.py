"""Compare a Spark DataFrame with the rows of a DuckDB statement."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["badge_swipes", "swipe_exports", "students", "teachers", "roster_feed"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s)
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("object")
        elif pd.api.types.is_integer_dtype(out[c]) or str(out[c].dtype) in ("Int64", "Int32"):
            out[c] = out[c].astype("float64")
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out


def rows_equal(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9,
               abs_tol: float = 1e-6) -> tuple[bool, str]:
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g, w = _normalise(got), _normalise(want)
    floats = [c for c in g.columns if pd.api.types.is_float_dtype(g[c])
              and not (g[c].dropna() == g[c].dropna().round()).all()]
    keys = [c for c in g.columns if c not in floats]
    order = keys + floats
    g = g.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    w = w.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.to_numpy(float), b.to_numpy(float), rtol=rel, atol=abs_tol, equal_nan=True)
        else:
            ok = np.array([(x == y) or (_isnull(x) and _isnull(y)) for x, y in zip(a, b)])
        if not ok.all():
            i = int(np.argmin(ok))
            return False, f"column {c} differs at sorted row {i}: {a.iloc[i]!r} vs {b.iloc[i]!r}"
    return True, "ok"


def _isnull(x) -> bool:
    if x is None or x is pd.NaT:
        return True
    try:
        return isinstance(x, float) and math.isnan(x)
    except TypeError:
        return False


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = df.toPandas()
    want = con.execute(sql).df()
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    ok, why = rows_equal(got, want)
    assert ok, why
