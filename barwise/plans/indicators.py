"""Indicator jobs over the clean rate bars of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import indicators as ind
from barwise.operators.registry import indicator_grid as grid
from barwise.operators.registry import indicator_sweep as sweep
from barwise.operators.series import LEN, POS
from barwise.plans.common import rates_bars, rows, short_series
from barwise.session import job_dir, materialize

EMA_LENGTHS = (12, 21, 50, 90, 100, 180, 200)
ATR_LENGTHS = (7, 14, 21)
BAND_LENGTHS = (10, 20)
KEYS = ("symbol", "ts")


def _prices(bars: DataFrame) -> DataFrame:
    """What indicators read of positioned bars; recurrences would carry all other columns along."""
    return bars.select(*KEYS, *ind.OHLC, POS, LEN)


def _run(spark: SparkSession, data_dir: str, specs: list[ind.Indicator]) -> DataFrame:
    bars = rates_bars(spark, data_dir)
    out = ind.add_indicators(bars, specs, rows=rows(spark))
    names = [o for s in specs for o in s.outputs]
    return out.select(*KEYS, *names)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar log returns of open, high, low and close for every bar."""
    return _run(spark, data_dir, [ind.log_return_of(c) for c in ind.OHLC])


def first_return_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log returns with each series' undefined first return copied from its second."""
    return _run(spark, data_dir, [ind.log_return_backfilled(c) for c in ind.OHLC])


def ema_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMAs of close for lengths 12, 21, 50, 90, 100, 180 and 200."""
    return _run(spark, data_dir, [ind.ema(n) for n in EMA_LENGTHS])


def atr_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range and Wilder ATR for lengths 7, 14 and 21."""
    specs = [ind.true_range()] + [ind.atr(n) for n in ATR_LENGTHS]
    return _run(spark, data_dir, specs)


def ema_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMA 50, 100 and 200 minus close (in that order) as ema_short, ema_mid, ema_long."""
    bars = rates_bars(spark, data_dir)
    out = ind.add_indicators(bars, distance_specs(), rows=rows(spark), short=short_series(spark, data_dir))
    return out.select(*KEYS, "ema_short", "ema_mid", "ema_long")


def distance_specs() -> list[ind.Indicator]:
    """EMA 50, 100 and 200 minus close as ema_short, ema_mid and ema_long."""
    return ind.ema_distance((50, 100, 200))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger bands (two population deviations) for lengths 10 and 20."""
    return _run(spark, data_dir, [ind.bollinger(n, 2.0) for n in BAND_LENGTHS])


def heikin_ashi_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heikin-Ashi candles with strong-bull, strong-bear and neutral flags."""
    return _run(spark, data_dir, [ind.heikin_ashi()])


def indicator_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple moving averages of close over 5, 10, 20 and 50 bars, by name."""
    bars = rates_bars(spark, data_dir)
    periods = (5, 10, 20, 50)
    return sweep(bars, "sma", periods, rows=rows(spark)).select(*KEYS, *[f"sma_{p}" for p in periods])


GRID = [{"length": 10, "k": 2}, {"length": 20, "k": 2}, {"length": 20, "k": 3}]


def indicator_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper Bollinger bands for three (length, width) parameter sets, by name."""
    from barwise.operators.registry import grid_column_name

    bars = rates_bars(spark, data_dir)
    cols = [grid_column_name("bbu", p) for p in GRID]
    return grid(bars, "bbu", GRID, rows=rows(spark)).select(*KEYS, *cols)


def table_specs() -> list[ind.Indicator]:
    """Indicators of the wide per-bar indicator table."""
    return (
        [ind.log_return_of(c) for c in ind.OHLC]
        + [ind.ema(n) for n in EMA_LENGTHS]
        + [ind.true_range()] + [ind.atr(n) for n in ATR_LENGTHS]
        + [ind.bollinger(n, 2.0) for n in BAND_LENGTHS]
        + [ind.heikin_ashi()]
    )


TABLE_COLUMNS = (
    ["log_open", "log_high", "log_low", "log_close"]
    + [f"ema_{n}" for n in EMA_LENGTHS]
    + ["tr"] + [f"atr_{n}" for n in ATR_LENGTHS]
    + ["bb_upper_10", "bb_lower_10", "bb_upper_20", "bb_lower_20"]
    + list(ind.HA_COLUMNS)
)


def indicator_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-bar indicator table, not yet written."""
    bars = _prices(rates_bars(spark, data_dir))
    out = ind.add_indicators(bars, table_specs(), rows=rows(spark), short=short_series(spark, data_dir))
    return out.select(*KEYS, *TABLE_COLUMNS)


def indicator_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the wide indicator table, write it as Parquet and return the stored table."""
    path = out_dir or job_dir(spark, "indicator_table")
    indicator_table_frame(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def registry_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One registered indicator of each input kind, looked up by name: RSI 14
    (close), midprice 10 (high-low), true range (high-low-close), balance of
    power and doji flag (open-high-low-close)."""
    from barwise.operators.registry import lookup

    bars = rates_bars(spark, data_dir)
    wanted = [("rsi", {"length": 14}, "rsi_14"), ("midprice", {"length": 10}, "midprice_10"),
              ("true_range", {}, "true_range"), ("bop", {}, "bop"), ("doji", {}, "doji")]
    specs = [lookup(name)[1](**params, name=col) for name, params, col in wanted]
    out = ind.add_indicators(bars, specs, rows=rows(spark))
    return out.select(*KEYS, *[col for _, _, col in wanted])


def _in_turn(spark: SparkSession, data_dir: str, first: list[ind.Indicator], then: list[ind.Indicator]) -> DataFrame:
    """Indicators of bars, then indicators of those; the first ones are stored, as the others read them twice."""
    short, names = short_series(spark, data_dir), [o for s in first for o in s.outputs]
    staged = ind.add_indicators(_prices(rates_bars(spark, data_dir)), first, rows=rows(spark), short=short)
    out = ind.add_indicators(materialize(staged.select(*KEYS, POS, LEN, *names)), then, rows=rows(spark), short=short)
    return out.select(*KEYS, *names, *[o for s in then for o in s.outputs])


def oscillator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD (12, 26, 9), slow stochastic, commodity channel index and Williams %R (14 bars) for every bar."""
    out = _in_turn(spark, data_dir, [ind.macd(), ind.stochastic(), ind.cci(), ind.williams_r()], [ind.macd_signal()])
    return out.select(*KEYS, "macd", "macd_signal", "macd_hist", "stoch_k", "stoch_d", "cci", "williams_r")


def directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directional indicators and average directional index of 14 bars, to tell trends from sideways markets."""
    return _in_turn(spark, data_dir, [ind.directional()], [ind.adx()])
