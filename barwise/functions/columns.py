"""Column expressions shared by operators and jobs; all run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_hot(label: str | Column, k: int = 3) -> Column:
    """Class index to a length-``k`` float vector with 1.0 at the index."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda j: F.when(j == lab, 1.0).otherwise(0.0)
    ).cast("array<float>")


def argmax_class(probs: str | Column) -> Column:
    """0-based index of the largest element; the first maximum wins ties."""
    p = F.col(probs) if isinstance(probs, str) else probs
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def seconds_of_day(ts: str | Column) -> Column:
    """Seconds since UTC midnight, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(t) / F.lit(1_000_000)), F.lit(86_400))


def hhmm_seconds(text: str) -> int:
    """Seconds since midnight of an ``HH:MM`` text."""
    h, m = text.split(":")[:2]
    return int(h) * 3600 + int(m) * 60


def in_session(ts: str | Column, start: str = "06:00", end: str = "21:00") -> Column:
    """Time of day strictly between ``start`` and ``end`` (both excluded)."""
    s = seconds_of_day(ts)
    return (s > F.lit(hhmm_seconds(start))) & (s < F.lit(hhmm_seconds(end)))


def round_half_even(x: str | Column, places: int = 5) -> Column:
    """Round to ``places`` decimals, halves to even, in double (``bround``)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.bround(c, places)
