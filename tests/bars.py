"""Small bar tables built by tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

BAR_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double"


def bars(spark: SparkSession, rows: list[tuple], symbol: str = "EURUSD", start: datetime | None = None,
         step_minutes: int = 15) -> DataFrame:
    """Rows of (open, high, low, close) as consecutive bars of one symbol."""
    t0 = start or datetime(2025, 1, 6, 0, 0)
    data = [(symbol, t0 + timedelta(minutes=step_minutes * k), *map(float, r)) for k, r in enumerate(rows)]
    return spark.createDataFrame(data, BAR_SCHEMA)
