"""Helpers to compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import glob
import os
import decimal

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = out[c]
        if s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], decimal.Decimal):
            out[c] = s.map(lambda x: None if x is None else float(x)).astype("float64")
        elif pd.api.types.is_bool_dtype(s) or (s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (bool, np.bool_))):
            out[c] = s.map(lambda x: np.nan if pd.isna(x) else float(bool(x))).astype("float64")
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df, duck_df: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6,
                keys=None) -> None:
    """Assert equal multisets of rows; floats compare with a tolerance."""
    left = _normalise(spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df)
    right = _normalise(duck_df)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    cols = list(keys or left.columns)
    def order(d):
        k = d[cols].astype(str)
        return d.iloc[np.lexsort([k[c].values for c in reversed(cols)])].reset_index(drop=True)
    left, right = order(left), order(right)
    for c in left.columns:
        a, b = left[c], right[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype("float64").values
            b = pd.to_numeric(b, errors="coerce").astype("float64").values
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c} differs at {len(bad)} rows, e.g. {a[bad[:3]]} vs {b[bad[:3]]}"
        else:
            sa, sb = a.astype(str).values, b.astype(str).values
            sa = np.where(pd.isna(a).values, "<null>", sa)
            sb = np.where(pd.isna(b).values, "<null>", sb)
            bad = np.where(sa != sb)[0]
            assert len(bad) == 0, f"column {c} differs at {len(bad)} rows, e.g. {sa[bad[:3]]} vs {sb[bad[:3]]}"
