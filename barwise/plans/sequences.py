"""Jobs producing one matrix of recent bars per bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import labels as L
from barwise.operators.scaling import scale_windows, shift_to_top
from barwise.operators.sequences import flatten_float, lookback, reshape
from barwise.operators.series import POS, windowed
from barwise.plans.common import HORIZON, LOOK_BACK, SL, TP, rates_bars, rows

OHLC = ["open", "high", "low", "close"]
WINDOW_BACK = 20  # 21-row windows


def _ohlc_windows(spark: SparkSession, data_dir: str, back: int = WINDOW_BACK,
                  include_current: bool = True) -> DataFrame:
    bars = rates_bars(spark, data_dir)
    return lookback(bars, {"seq": OHLC}, back, include_current, rows=rows(spark))


def lookback_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous 30 bars' open, high, low and close for every bar with 30 predecessors."""
    out = _ohlc_windows(spark, data_dir, LOOK_BACK, include_current=False)
    return out.filter(F.col(POS) >= LOOK_BACK).select("symbol", "ts", "seq")


def scale_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 21-bar OHLC window normalised on its own to [-2, 2] log-return scale."""
    out = _ohlc_windows(spark, data_dir).filter(F.col(POS) >= WINDOW_BACK)
    out = scale_windows(out.select("symbol", "ts", "seq"), "seq", 4, "scaled", -2.0, 2.0)
    return out.select("symbol", "ts", F.col("scaled").alias("seq"))


def shift_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-bar OHLC windows shifted so the largest cell is 1.5, with the bar's
    first-touch label (null without a full horizon)."""
    bars = rates_bars(spark, data_dir)
    cols = {
        "seq": lambda w: F.collect_list(F.array(*OHLC)).over(w.rowsBetween(-WINDOW_BACK, 0)),
        "future": lambda w: F.collect_list(F.struct("high", "low")).over(w.rowsBetween(1, HORIZON)),
    }
    out = windowed(bars, cols, back=WINDOW_BACK, fwd=HORIZON, rows=rows(spark))
    out = out.filter(F.col(POS) >= WINDOW_BACK)
    label = F.when(
        L.full_horizon(out, HORIZON), L.label_first_touch(F.col("close"), F.col("future"), SL, TP, HORIZON)
    ).cast("int")
    return out.select("symbol", "ts", shift_to_top(F.col("seq"), 1.5).alias("seq"), label.alias("label"))


def reshape_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat 84-value OHLC vectors reshaped to 21 x 4, failing on any other length."""
    out = _ohlc_windows(spark, data_dir).filter(F.col(POS) >= WINDOW_BACK)
    flat = F.flatten(F.col("seq"))
    return out.select("symbol", "ts", reshape(flat, WINDOW_BACK + 1, 4).alias("seq"))


def flatten_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-bar OHLC windows flattened to one single-precision vector."""
    out = _ohlc_windows(spark, data_dir).filter(F.col(POS) >= WINDOW_BACK)
    return out.select("symbol", "ts", flatten_float(F.col("seq")).alias("flat"))
