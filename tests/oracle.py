"""Run plain SQL on DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "funnel_events",
    "upload_batches",
    "upload_lines",
    "companies",
    "scenarios",
    "view_filters",
    "ab_pairs",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    con = duck(base_dir)
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float) else (False, "f", round(v, 6)) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9, label: str = "") -> None:
    """Assert two result sets are equal as multisets of rows, floats within ``tol``."""
    assert list(actual.columns) == list(expected.columns), (label, list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(rows(actual, cols), key=_key)
    e = sorted(rows(expected, cols), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            assert _close(va, ve, tol), f"{label}: column {c}: {va!r} != {ve!r}\nrow {ra}\nexpected {re_}"
