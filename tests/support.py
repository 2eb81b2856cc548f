"""Helpers shared by the tests: table folders and DuckDB comparisons."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bars", "assets", "rate_sheet", "panel", "baskets", "signals", "svm_margins"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]") if not isinstance(s.dropna().iloc[0], str) else s
    return out


def _is_null(x) -> bool:
    if isinstance(x, (list, np.ndarray)):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _cells_equal(a, b, rel: float, abs_tol: float) -> bool:
    a_null = _is_null(a)
    b_null = _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (list, np.ndarray)) or isinstance(b, (list, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_cells_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (pd.Timestamp, np.datetime64)) or isinstance(b, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    return a == b


def frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                 abs_tol: float = 1e-12) -> list[str]:
    """Differences between two frames compared row by row after sorting by
    ``keys``; an empty list means they match."""
    problems: list[str] = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g = _normalise(got)
    w = _normalise(want)
    for k in keys:
        if pd.api.types.is_datetime64_any_dtype(w[k]) or pd.api.types.is_datetime64_any_dtype(g[k]):
            g[k] = pd.to_datetime(g[k]).astype("datetime64[us]")
            w[k] = pd.to_datetime(w[k]).astype("datetime64[us]")
        elif g[k].dtype == object or w[k].dtype == object:
            g[k] = g[k].astype(str)
            w[k] = w[k].astype(str)
    g = g.sort_values(keys).reset_index(drop=True)
    w = w.sort_values(keys).reset_index(drop=True)
    if len(g) != len(w):
        gk = set(map(tuple, g[keys].astype(str).values))
        wk = set(map(tuple, w[keys].astype(str).values))
        problems.append(f"only in result: {sorted(gk - wk)[:5]}; only in reference: {sorted(wk - gk)[:5]}")
        return problems
    for c in g.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            if not _cells_equal(a, b, rel, abs_tol):
                problems.append(f"{c} row {i} ({g.loc[i, keys].tolist()}): {a!r} vs {b!r}")
                break
    return problems


def compare_with_sql(df, sql: str, root: str, keys: list[str], **tol) -> list[str]:
    got = df.toPandas()
    want = duck(root).execute(sql).df()
    return frames_match(got, want, keys, **tol)
