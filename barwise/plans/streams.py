"""Streaming jobs run to completion over the available input, then read back.

Each runs its query with ``trigger(availableNow=True)`` and a checkpoint under
its output folder; running it again with the same folder resumes from the
checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.scaling import fit_minmax
from barwise.plans.common import rates_bars, rows
from barwise.plans.orders import TICKET_COLUMNS
from barwise.plans.samples import R_TECH, live_indicator_frame
from barwise.session import fresh_dir, prepare
from barwise.sources.tables import load
from barwise.sources.ticks import CLEAN_COLUMNS, valid_asks
from barwise.streaming.features import run_bar_features
from barwise.streaming.orders import current_tickets, run_order_tickets
from barwise.streaming.sources import read_batches
from barwise.streaming.ticks import run_clean_ticks, run_tick_bars


def stream_clean_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, de-duplicated ticks written continuously to a table."""
    prepare(spark)
    base = out_dir or fresh_dir(spark, "stream_clean_ticks")
    run_clean_ticks(spark, data_dir, base)
    return read_batches(spark, f"{base}/ticks").select(*CLEAN_COLUMNS)


def stream_tick_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """15-minute bid bars emitted once each after they close (10 minutes lateness)."""
    prepare(spark)
    base = out_dir or fresh_dir(spark, "stream_tick_bars")
    run_tick_bars(spark, data_dir, base)
    return read_batches(spark, f"{base}/bars").select("symbol", "ts", "open", "high", "low", "close", "ticks")


def stream_resample_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly bid bars emitted once each after they close (one hour lateness)."""
    prepare(spark)
    base = out_dir or fresh_dir(spark, "stream_resample_hourly")
    run_tick_bars(spark, data_dir, base, every="1 hour", lateness="1 hour")
    return read_batches(spark, f"{base}/bars").select("symbol", "ts", "open", "high", "low", "close", "ticks")


def feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol min and max of the indicator log returns over the whole clean series."""
    frame = live_indicator_frame(rates_bars(spark, data_dir), rows(spark))
    return fit_minmax(frame, R_TECH)


def stream_bar_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live model inputs for every new closed bar of the rates stream."""
    prepare(spark)
    base = out_dir or fresh_dir(spark, "stream_bar_features")
    scaler = feature_scaler(spark, data_dir)
    scaler.write.mode("overwrite").parquet(f"{base}/scaler")
    run_bar_features(spark, data_dir, spark.read.parquet(f"{base}/scaler"), base)
    return read_batches(spark, f"{base}/features").select("symbol", "ts", "x1", "x2")


def stream_order_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order tickets from a stream of scores, each batch priced from the quotes that are there by then."""
    prepare(spark)
    base = out_dir or fresh_dir(spark, "stream_order_tickets")
    run_order_tickets(spark, data_dir, lambda: valid_asks(load(spark, data_dir, "ticks")), base)
    tickets = current_tickets(spark, f"{base}/tickets")
    if tickets is None:
        return spark.createDataFrame([], "symbol string, ts timestamp, model string, side string, price double, "
                                         "sl double, tp double, volume double")
    return tickets.select(*TICKET_COLUMNS).withColumn("volume", F.col("volume").cast("double"))
