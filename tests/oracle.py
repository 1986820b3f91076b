"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["job_status_log", "archived_jobs", "production_tasks", "job_retries"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("f", v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return ("t", pd.Timestamp(v).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return ("a", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    try:
        if pd.isna(v):
            return ("~null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("s", str(v))


def _coarse(value):
    if isinstance(value, tuple) and value and value[0] == "f" and value[1] != int(value[1]):
        return ("f", float(f"{value[1]:.4g}"))
    if isinstance(value, tuple) and value and value[0] == "a":
        return ("a", tuple(_coarse(x) for x in value[1]))
    return value


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("f",):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("a",):
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object)
    rows = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: repr(tuple(_coarse(v) for v in r)))


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b)
    )


def align_dates(got: pd.DataFrame, want: pd.DataFrame) -> pd.DataFrame:
    """DuckDB hands DATE columns to pandas as timestamps; turn them back into dates."""
    want = want.copy()
    for c in got.columns:
        sample = got[c].dropna()
        if len(sample) and isinstance(sample.iloc[0], dt.date) and not isinstance(
            sample.iloc[0], dt.datetime
        ):
            want[c] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in want[c]]
    return want


def assert_same_rows(spark_df, sql: str, data_dir: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    want = align_dates(got, want)
    a, b = rows_of(got, list(got.columns)), rows_of(want, list(got.columns))
    if not same_rows(a, b):
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:3]
        only_sql = [r for r in b if r not in sa][:3]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} sql rows; only spark: {only_spark}; only sql: {only_sql}"
        )
    return len(a)
