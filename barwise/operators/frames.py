"""Row filters, alignment joins, backfill and unions on positioned series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import in_session
from barwise.operators.series import DEFAULT_BLOCK_ROWS, LEN, POS, windowed

KEYS = ["symbol", "ts"]


def drop_warmup(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``cols`` (indicator warm-up)."""
    return df.dropna(subset=list(cols))


def session_filter(df: DataFrame, start: str = "06:00", end: str = "21:00", ts: str = "ts") -> DataFrame:
    """Keep rows whose UTC time of day lies strictly between ``start`` and ``end``.

    Apply it after window columns are built: bars outside the session still
    feed the windows of bars inside it.
    """
    return df.filter(in_session(ts, start, end))


def complete_anchors(df: DataFrame, back: int, forward: int) -> DataFrame:
    """Rows with more than ``back`` earlier rows and ``forward`` later ones."""
    return df.filter((F.col(POS) > back) & (F.col(POS) + forward <= F.col(LEN) - 1))


def align_features(left: DataFrame, right: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Put two tables of the same bars side by side by key (an equi-join on
    (symbol, ts)); rows present on one side only are dropped."""
    return left.join(right, keys)


def select_anchors(df: DataFrame, anchors: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Rows of ``df`` whose keys appear in ``anchors`` (a left semi join)."""
    return df.join(anchors.select(*keys), keys, "left_semi")


def backfill_first(df: DataFrame, cols: list[str], by: str = "symbol",
                   rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Copy each series' row 1 into row 0 for ``cols`` (values undefined at
    the first row, such as returns)."""
    spec = {c: (lambda w, c=c: F.when(F.col(POS) == 0, F.lead(c).over(w)).otherwise(F.col(c))) for c in cols}
    return windowed(df, spec, back=0, fwd=1, by=by, rows=rows)


def union_samples(*dfs: DataFrame) -> DataFrame:
    """Append sample tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
