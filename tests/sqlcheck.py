"""Compare a query's DataFrame with the result of its SQL statement run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

from roadpulse import schemas


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]").astype("int64").where(out[c].notna(), None)
    return out


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def _key(v):
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (1, round(float(v), 6), "")
    return (2, 0.0, str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_plain(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-7, abs_: float = 1e-6
            ) -> list[str]:
    """Return a list of differences (empty when the results agree as multisets)."""
    left = _normalise(spark_df.toPandas())
    right = _normalise(con.execute(sql).df())
    problems = []
    if list(left.columns) != list(right.columns):
        problems.append(f"columns differ: {list(left.columns)} vs {list(right.columns)}")
        return problems
    lr, rr = _rows(left), _rows(right)
    if len(lr) != len(rr):
        problems.append(f"row counts differ: spark {len(lr)} vs sql {len(rr)}")
    for a, b in zip(lr, rr):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"row differs: spark {a} vs sql {b}")
            if len(problems) > 5:
                break
    return problems
