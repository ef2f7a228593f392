"""Comparing a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["source_posts", "upload_messages", "landing_objects", "keyed_posts", "stream_store", "stream_progress"]


def run_duckdb(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return pd.DataFrame(rel.fetchall(), columns=cols)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(r[c]) for c in columns) for r in df.to_dict("records")]
    return sorted(rows, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    rows = sdf.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=sdf.columns)


def assert_same(sdf, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> None:
    got = spark_rows(sdf)
    want = run_duckdb(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = [c for c in got.columns if c not in ignore]
    g, w = normalized_rows(got, cols), normalized_rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
