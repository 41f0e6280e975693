"""Helpers comparing a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("ticks", "rates", "bar_lines", "model_scores", "fills", "instruments", "barrier_settings")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    # A zone other than UTC: the statements must not depend on it.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if type(v) is datetime.date:  # one side gives dates, the other their midnight
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9, ordered: bool = False):
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    assert len(got) == len(expected), (len(got), len(expected))
    for frame in (got, expected):
        for c in frame.columns:
            if pd.api.types.is_datetime64_any_dtype(frame[c]) and getattr(frame[c].dt, "tz", None) is not None:
                frame[c] = frame[c].dt.tz_convert("UTC").dt.tz_localize(None)
    if not ordered:
        got = got.sort_values(keys, kind="stable").reset_index(drop=True)
        expected = expected.sort_values(keys, kind="stable").reset_index(drop=True)
    bad = []
    for r in range(len(got)):
        for c in cols:
            a, b = _norm(got.at[r, c]), _norm(expected.at[r, c])
            if not _close(a, b, tol):
                bad.append((r, c, a, b))
                if len(bad) > 5:
                    break
        if len(bad) > 5:
            break
    assert not bad, bad
