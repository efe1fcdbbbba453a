"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every ``<name>.parquet`` of ``data_dir`` registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, np.ma.MaskedArray):
        return tuple(None if masked else _norm(v) for v, masked in zip(value.data, np.ma.getmaskarray(value)))
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and getattr(value, "ndim", 0) == 1):
        return tuple(_norm(v) for v in list(value))
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, bool):
        return int(value)
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _kind(v) -> str:
    if isinstance(v, (int, float)):
        return "n"
    return type(v).__name__


def _sort_value(v):
    if _kind(v) == "n":
        return round(float(v), 6)
    if isinstance(v, tuple):
        return repr(v)
    return v


def _sort_key(row: tuple):
    return tuple((v is None, _kind(v), _sort_value(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rel) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    """Multiset equality of rows, floats compared with a relative tolerance."""
    columns = list(expected.columns)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = _rows(spark_df.toPandas(), columns)
    want = _rows(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)


def check_against_sql(spark_df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    assert_same_rows(spark_df, duck_query(data_dir, sql), rel, ordered)
