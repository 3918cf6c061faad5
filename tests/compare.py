"""Comparison of a Spark result with an expected table, row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pandas as pd


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, dict):
        return [_norm(x) for x in v.values()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def records(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in rows]


def _sort_key(row: tuple, idx: list[int]):
    return tuple((row[i] is None, "" if row[i] is None else str(row[i])) for i in idx)


def assert_rows_match(actual: list[dict], expected: list[dict], columns: list[str], key: list[str],
                      rel: float = 1e-9) -> None:
    """Same number of rows and, matched by `key`, the same values (numbers
    within `rel`)."""
    a = records(actual, columns)
    e = records(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    idx = [columns.index(k) for k in key]
    a.sort(key=lambda r: _sort_key(r, idx))
    e.sort(key=lambda r: _sort_key(r, idx))
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0][0]} != {bad[0][1]} ({columns})"


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]
