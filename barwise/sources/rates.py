"""Broker rate exports: 15-minute bars stamped with epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.series import with_positions

PRICES = ("open", "high", "low", "close")


def positive_prices() -> Column:
    """True when all four prices are positive."""
    return (F.col("open") > 0) & (F.col("high") > 0) & (F.col("low") > 0) & (F.col("close") > 0)


def bars_from_rates(rates: DataFrame) -> DataFrame:
    """Rates rows as bars: ``ts`` from epoch seconds, broker-only columns dropped.

    Rows with a price <= 0 (broken exports) are dropped.
    """
    return rates.filter(positive_prices()).select(
        "symbol",
        F.timestamp_seconds("time").alias("ts"),
        *PRICES,
        "tick_volume",
        "spread",
    )


def rate_series(rates: DataFrame, rows_by: str = "symbol") -> DataFrame:
    """Clean, positioned bar series: one row per (symbol, ts), with ``i`` and ``n_bars``.

    Repeated exports of one bar are copies of each other, so they collapse
    while rows are numbered, in the same shuffle.
    """
    return with_positions(bars_from_rates(rates), by=rows_by, ts="ts", dedupe=True)


def rate_validity(rates: DataFrame) -> Column:
    """Reason a rates row is unusable, or null when it is a valid bar."""
    o, h, lo, c = (F.col(x) for x in PRICES)
    return (
        F.when(~F.coalesce(positive_prices(), F.lit(False)), F.lit("non_positive_price"))
        .when(lo > F.least(o, c), F.lit("low_above_body"))
        .when(h < F.greatest(o, c), F.lit("high_below_body"))
    )


def ingest_rates(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rate exports into a clean bar table and a quarantine.

    The bar table has one row per (symbol, ts); when valid rows of one key
    differ, the one read last (file, then row within the file) wins, so
    repeated identical exports collapse and re-runs give the same rows.
    The quarantine keeps every invalid row once, with its reason.
    """
    tagged = rates.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).withColumn("reason", rate_validity(rates))
    valid = tagged.filter(F.col("reason").isNull())
    order = F.struct("_file", "_row")
    payload = F.struct("open", "high", "low", "close", "tick_volume", "spread")
    bars = (
        valid.groupBy("symbol", "time")
        .agg(F.max_by(payload, order).alias("_b"))
        .select(
            "symbol",
            F.timestamp_seconds("time").alias("ts"),
            *[F.col(f"_b.{c}").alias(c) for c in ("open", "high", "low", "close", "tick_volume", "spread")],
        )
    )
    quarantine = (
        tagged.filter(F.col("reason").isNotNull())
        .drop("_file", "_row")
        .dropDuplicates()
    )
    return bars, quarantine
