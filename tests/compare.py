"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if not hasattr(v, "hour"):
            return v.isoformat() + "T00:00:00"
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm_value(x, digits) for x in list(v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalised_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm_value(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _is_missing(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(None if _is_missing(v) else v for v in rec) for rec in pdf.itertuples(index=False)]


def assert_same(df, sql: str, data_dir: str, digits: int = 6) -> None:
    """Row multisets equal after rounding doubles to ``digits`` places; columns matched by name."""
    expected = duckdb_frame(sql, data_dir)
    assert sorted(df.columns) == sorted(expected.columns), (df.columns, list(expected.columns))
    expected = expected[list(df.columns)]
    got = normalised_rows(spark_rows(df), digits)
    want = normalised_rows(pandas_rows(expected), digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
