"""Resampling ticks or bars into wider time buckets.

Buckets are whole multiples of ``every`` seconds since the epoch (UTC), so
they never span a gap or reach past the data: a bucket exists only where it
holds rows. Aggregation is partial per map task (first, last, max, min and
counts all combine), so one busy bucket does not gather its raw rows into a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_start(ts: str | Column, every_seconds: int) -> Column:
    """Start of the ``every_seconds`` bucket holding ``ts`` (UTC, epoch-aligned)."""
    us = int(every_seconds) * 1_000_000
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(us)) * F.lit(us))


def resample_ticks(ticks: DataFrame, every_seconds: int, price: str = "bid",
                   by: str = "symbol", count_name: str = "ticks") -> DataFrame:
    """OHLC bars of one price column from (already valid, de-duplicated) ticks.

    open/close are the prices of the earliest/latest tick by (ts, tick_id).
    """
    order = F.struct("ts", "tick_id")
    return ticks.groupBy(by, bucket_start("ts", every_seconds).alias("ts")).agg(
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.count(F.lit(1)).alias(count_name),
    )


def resample_bars(bars: DataFrame, every_seconds: int, by: str = "symbol") -> DataFrame:
    """Wider bars from narrower ones: first open, max high, min low, last close,
    the number of input bars and the summed tick volume."""
    return bars.groupBy(by, bucket_start("ts", every_seconds).alias("ts")).agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("tick_volume").alias("tick_volume"),
    )
