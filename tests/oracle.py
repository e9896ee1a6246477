"""Compare a Spark DataFrame with the rows a DuckDB query returns over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= abs_ + rel * max(abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_df, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Rows of the Spark DataFrame equal the expected rows, as multisets, within tolerance."""
    columns = list(expected.columns)
    actual = actual_df.toPandas()
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    got = rows_of(actual, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if key:
        idx = [columns.index(k) for k in key]
        got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        want.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_), f"row {g} != expected {w}"


def assert_matches_sql(actual_df, folder: str, sql: str, key: list[str] | None = None,
                       rel: float = 1e-9, abs_: float = 1e-6) -> None:
    assert_same_rows(actual_df, duck(folder, sql), key=key, rel=rel, abs_=abs_)
