"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["sensor_readings", "landing_files", "ingestion_ledger", "calibration", "processed_readings", "attempt_checksums"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def bag(df: pd.DataFrame) -> Counter:
    df = df.astype(object).where(df.notna(), None)
    return Counter(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    return a == b


def same_bag(got: Counter, want: Counter) -> bool:
    """Multiset equality with a float tolerance for values that round apart."""
    if got == want:
        return True
    a = sorted((got - want).elements(), key=repr)
    b = sorted((want - got).elements(), key=repr)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b)
    )


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_matches(sdf, sql: str, folder: str) -> None:
    got = sdf.toPandas()
    want = connect(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    g, w = bag(got), bag(want)
    assert same_bag(g, w), (
        f"{len(got)} vs {len(want)} rows; only Spark: {list((g - w).items())[:3]}; "
        f"only SQL: {list((w - g).items())[:3]}"
    )
