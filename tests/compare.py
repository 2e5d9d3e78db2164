"""Order-insensitive comparison of result rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        # Dates come back as midnight timestamps from some engines.
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same_rows(expected: pd.DataFrame, got: pd.DataFrame, name: str = "") -> None:
    assert list(expected.columns) == list(got.columns), (name, list(expected.columns), list(got.columns))
    a, b = rows_of(expected), rows_of(got)
    if a == b:
        return
    only_a = [r for r in a if r not in set(b)][:5]
    only_b = [r for r in b if r not in set(a)][:5]
    raise AssertionError(f"{name}: {len(a)} expected rows, {len(b)} rows\n expected only {only_a}\n got only {only_b}")
