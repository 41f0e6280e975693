"""Band breakout jobs: signals, debouncing, brackets, trade outcomes, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators import labels as L
from barwise.operators import signals as S
from barwise.operators.series import LEN, POS, windowed
from barwise.plans.common import rates_bars, rows
from barwise.session import materialize

BANDS = (10, 20)
# Reward (target as a multiple of the stop) per band length.
REWARDS = {10: 1.5, 20: 1.0}
GAP = 3
TRADE_HORIZON = 15  # bars i+1 .. i+14 are tested
SAMPLE_BACK = 20


def _signal_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with the 200-bar EMA and both band pairs."""
    specs = [ind.ema(200)] + [ind.bollinger(b, 2.0) for b in BANDS]
    return ind.add_indicators(rates_bars(spark, data_dir), specs, rows=rows(spark))


def band_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars piercing a band against the 200-bar trend, per band (10, 20)."""
    return S.band_signals(_signal_bars(spark, data_dir), BANDS).select("symbol", "ts", "band", "side", POS)


def _kept(bars: DataFrame) -> DataFrame:
    """Debounced signals with their bar's prices; ``bars`` is stored, as debouncing reads it twice."""
    signals = S.band_signals(bars, BANDS, keep=["close", "high", "low", LEN])
    return S.debounce(signals, GAP, rows=rows(bars.sparkSession))


def debounced_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band signals thinned to more than three bars apart per symbol, band and side."""
    return _kept(materialize(_signal_bars(spark, data_dir))).select("symbol", "ts", "band", "side", POS)


def _bracketed(bars: DataFrame) -> DataFrame:
    stop = S.adaptive_stop(F.col("side"), F.col("high"), F.col("low"), F.col("close"))
    return _kept(bars).withColumn("stop", stop).withColumn(
        "target", S.reward_for_band(F.col("band"), REWARDS) * F.col("stop"))


def adaptive_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and target of each kept signal from its bar's own range."""
    bars = materialize(_signal_bars(spark, data_dir))
    return _bracketed(bars).select("symbol", "ts", "band", "side", "stop", "target")


def _outcomes(spark: SparkSession, data_dir: str, with_sequences: bool = False) -> DataFrame:
    """Kept signals with a full horizon and their trade's outcome; with look-back matrices if asked.

    Signals are chosen on slim rows and laid on their bars; price paths and
    matrices are then built and at once dropped for all bars without a signal.
    """
    bars = materialize(_signal_bars(spark, data_dir))
    signals = _bracketed(bars).filter(F.col(POS) + TRADE_HORIZON < F.col(LEN)).groupBy("symbol", POS).agg(
        F.collect_list(F.struct("band", "side", "stop", "target")).alias("signals"))  # one a band at most
    columns = {"future": lambda w: F.collect_list(F.struct("high", "low")).over(w.rowsBetween(1, TRADE_HORIZON - 1))}
    if with_sequences:
        for b in BANDS:
            columns[f"x_{b}"] = lambda w, b=b: F.collect_list(
                F.array("close", "ema_200", f"bb_upper_{b}", f"bb_lower_{b}")).over(w.rowsBetween(-SAMPLE_BACK, 0))
    paths = windowed(bars.join(signals, ["symbol", POS], "left"), columns, back=SAMPLE_BACK * with_sequences,
                     fwd=TRADE_HORIZON - 1, rows=rows(spark)).filter(F.col("signals").isNotNull())
    outcome = L.signal_trade_outcome(
        F.col("side"), F.col("close"), F.col("future"), F.col("stop"), F.col("target"), TRADE_HORIZON)
    return paths.select("symbol", "ts", POS, "close", *columns, F.inline("signals")).withColumn("outcome", outcome)


def signal_trade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each kept signal's own-side trade wins within the next 14 bars."""
    return _outcomes(spark, data_dir).select("symbol", "ts", "band", "side", "outcome")


def signal_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals tested, wins and win rate per symbol, band and side."""
    win = ((F.col("side") == "long") & (F.col("outcome") == 0)) | (
        (F.col("side") == "short") & (F.col("outcome") == 1))
    return (
        _outcomes(spark, data_dir)
        .groupBy("symbol", "band", "side")
        .agg(F.count(F.lit(1)).alias("signals"), F.count_if(win).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("signals"))
    )


def samples_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples at kept band signals: 21 rows of (close, ema_200, upper, lower) of
    the signal's band, labelled by the signal's own trade outcome."""
    out = _outcomes(spark, data_dir, with_sequences=True).filter(F.col(POS) > SAMPLE_BACK)
    x = F.when(F.col("band") == 10, F.col("x_10")).otherwise(F.col("x_20"))
    out = out.withColumn("x", x).filter(~F.exists(F.flatten("x"), lambda v: v.isNull()))
    return out.select("symbol", "ts", "band", "side", "x", F.col("outcome").alias("label"))
