"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["customer_accounts", "product_catalog", "warehouses", "devices", "sensor_thresholds",
          "payment_transactions", "web_events", "order_events", "app_metrics", "inventory_moves",
          "sensor_readings", "topic_records", "embeddings", "documents", "position_reports", "help_chunks",
          "payment_outcomes"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_col(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    if s.dtype == object or pd.api.types.is_string_dtype(s):
        s = s.astype(object).where(s.notna(), None)
        non_null = s.dropna()
        if len(non_null) and isinstance(non_null.iloc[0], decimal.Decimal):
            return s.map(lambda v: None if v is None else float(v)).astype("float64")
        if len(non_null) and hasattr(non_null.iloc[0], "tzinfo") and not isinstance(non_null.iloc[0], str):
            return pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_bool_dtype(s):
        return s.astype("object").where(s.notna(), None)
    if pd.api.types.is_integer_dtype(s) or pd.api.types.is_float_dtype(s):
        return s.astype("float64")
    return s


def normalize(df: pd.DataFrame, cols) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_col(df[c]).reset_index(drop=True) for c in cols})
    key = out.astype(str)
    order = key.sort_values(list(cols)).index
    return out.loc[order].reset_index(drop=True)


def spark_pandas(sdf) -> pd.DataFrame:
    rows = sdf.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=sdf.columns)


def assert_same(spark_df, ref: pd.DataFrame, ignore=(), rel=1e-9):
    got = spark_pandas(spark_df)
    cols = [c for c in ref.columns if c not in ignore]
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}"
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"
    a, b = normalize(got, cols), normalize(ref, cols)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            both_nan = x.isna() & y.isna()
            ok = both_nan | np.isclose(x.fillna(0), y.fillna(0), rtol=rel, atol=1e-9) & (x.isna() == y.isna())
            bad = (~ok).sum()
            assert bad == 0, f"column {c}: {bad} values differ, e.g. {x[~ok].head(3).tolist()} vs {y[~ok].head(3).tolist()}"
        else:
            eq = (x.astype(str) == y.astype(str))
            bad = (~eq).sum()
            assert bad == 0, f"column {c}: {bad} values differ, e.g. {x[~eq].head(3).tolist()} vs {y[~eq].head(3).tolist()}"
