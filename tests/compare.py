"""Order-insensitive comparison of Spark results with DuckDB expected results."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("subscriber_events", "ad_spend", "fx_responses", "shop_purchases")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """Plain Python value; dates and times as ISO text, midnight shown as a date."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        text = v.isoformat(sep=" ") if isinstance(v, datetime.datetime) else v.isoformat()
        text = text.split("+")[0]
        return text[:10] if text.endswith(" 00:00:00") else text[:19]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else str(v))) for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, abs_tol: float = 1e-6, rel_tol: float = 1e-9,
                ordered: bool = False) -> None:
    """Same columns and the same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    bad = []
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    ok = va is None and ve is None
                else:
                    ok = math.isclose(float(va), float(ve), rel_tol=rel_tol, abs_tol=abs_tol)
            else:
                ok = va == ve
            if not ok:
                bad.append((c, va, ve, ra))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:3]}"
