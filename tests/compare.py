"""Comparing job results with expected results, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["pos_transactions", "txn_text_feed", "pdv_dim", "product_dim", "weekly_loads",
          "submission_lines", "file_manifest"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if value is None or value is pd.NA or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def _sort_key(row: tuple, float_cols: set[int]):
    out = []
    for i, v in enumerate(row):
        if i in float_cols and v is not None:
            v = f"{float(v):.6e}"
        out.append((v is None, str(v)))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a_rows, e_rows = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows, expected {len(e_rows)}"
    float_cols = {i for i, c in enumerate(cols)
                  if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])}
    a_rows.sort(key=lambda r: _sort_key(r, float_cols))
    e_rows.sort(key=lambda r: _sort_key(r, float_cols))
    bad = [(x, y) for x, y in zip(a_rows, e_rows) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
