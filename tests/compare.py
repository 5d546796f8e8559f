"""Compare a Spark result with an SQL statement of the same result, run on DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ("trucks", "telemetry", "messages", "staging_lines", "location_log", "samples",
                  "shock_training", "road_training", "spoilage_training")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, 0.0, "")
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return (3, 0.0, str(pd.Timestamp(v)))
    if isinstance(v, (int, float, np.integer, np.floating, bool, np.bool_)):
        return (1, round(float(v), 6), "")
    return (2, 0.0, str(v))


def _cell_equal(a, b, rel: float, time_tol: float = 0.0) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (np.bool_, bool)) or isinstance(b, (np.bool_, bool)):
        return bool(a) == bool(b)
    if isinstance(a, (np.integer, int)) and isinstance(b, (np.integer, int)):
        return int(a) == int(b)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return abs((pd.Timestamp(a) - pd.Timestamp(b)).total_seconds()) <= time_tol
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     ordered: bool = False, time_tol: float = 0.0) -> None:
    """Equal as multisets of rows (or as sequences with ``ordered``), floats within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = _normalise(actual).astype(object).where(pd.notna(_normalise(actual)), None)
    e = _normalise(expected).astype(object).where(pd.notna(_normalise(expected)), None)
    a_rows = [tuple(r) for r in a.itertuples(index=False)]
    e_rows = [tuple(r) for r in e.itertuples(index=False)]
    if not ordered:
        a_rows.sort(key=lambda r: tuple(_key(v) for v in r))
        e_rows.sort(key=lambda r: tuple(_key(v) for v in r))
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for col, va, ve in zip(actual.columns, ra, re_):
            assert _cell_equal(va, ve, rel, time_tol), f"row {i} column {col}: {va!r} != {ve!r}\n{ra}\n{re_}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return con.execute(sql).fetchdf()
