"""Jobs that select, split, scale or stamp bars by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.frames import session_filter
from barwise.operators.scaling import apply_minmax, fit_minmax
from barwise.operators.series import LEN, POS
from barwise.operators.splits import chronological_split as split_positions
from barwise.operators.splits import last_n, train_test_split
from barwise.plans.common import HORIZON, LOOK_BACK, rates_bars

PRICES = ["open", "high", "low", "close"]


def session_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars starting strictly inside the 06:00-21:00 UTC session."""
    return session_filter(rates_bars(spark, data_dir)).select("symbol", "ts", "close")


def complete_anchors(spark: SparkSession, data_dir: str, back: int = LOOK_BACK, forward: int = HORIZON) -> DataFrame:
    """Bars with more than ``back`` earlier bars and ``forward`` later ones."""
    bars = rates_bars(spark, data_dir)
    keep = (F.col(POS) > back) & (F.col(POS) + forward <= F.col(LEN) - 1)
    return bars.filter(keep).select("symbol", "ts", POS)


def last_n_bars(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The newest 50 bars per symbol, rank 1 the newest."""
    return last_n(rates_bars(spark, data_dir), n).select("symbol", "ts", "rank", *PRICES)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / evaluation / holdout by position in each series."""
    out = split_positions(rates_bars(spark, data_dir))
    return out.select("symbol", "ts", F.col(POS).alias("j"), "split")


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices scaled to [-1, 1] with each symbol's min and max over its first 80%."""
    bars = rates_bars(spark, data_dir).withColumn("split", train_test_split())
    stats = fit_minmax(bars, PRICES, where=F.col("split") == "train")
    out = apply_minmax(bars, stats, PRICES, suffix="_s")
    return out.select("symbol", "ts", "split", *[f"{c}_s" for c in PRICES])
