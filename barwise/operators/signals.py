"""Bollinger band breakout signals, their debouncing and adaptive brackets.

A bar signals ``short`` when its high pierces the upper band while the
200-bar EMA is above the close, and ``long`` when its low pierces the lower
band while the EMA is below the close. Signals are thinned greedily per
(symbol, band, side): a signal is kept only if it comes more than ``gap``
bars after the last *kept* one. Runs of signals separated by more than
``gap`` bars ("islands") are independent, so the greedy walk runs per
island, over a short sorted array of positions, in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.series import DEFAULT_BLOCK_ROWS, POS, running_max


def band_side(band: int, trend: str = "ema_200") -> Column:
    """'short', 'long' or null for one band length; null inputs give null."""
    upper, lower = F.col(f"bb_upper_{band}"), F.col(f"bb_lower_{band}")
    ema, c = F.col(trend), F.col("close")
    short = (F.col("high") > upper) & (ema > c)
    long_ = (F.col("low") < lower) & (ema < c)
    return F.when(short, F.lit("short")).when(long_, F.lit("long"))


def band_signals(bars: DataFrame, bands=(10, 20), keep: list[str] | None = None) -> DataFrame:
    """One row per (bar, band) that signals, with ``band`` and ``side``.

    ``keep`` lists extra bar columns to carry along (prices, paths, windows).
    """
    keep = keep or []
    per_band = F.array(*[
        F.struct(F.lit(b).alias("band"), band_side(b).alias("side")) for b in bands
    ])
    return (
        bars.select("symbol", "ts", POS, *keep, F.inline(per_band))
        .filter(F.col("side").isNotNull())
    )


def debounce(signals: DataFrame, gap: int = 3, keys=("symbol", "band", "side"),
             rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Keep a signal only if its position exceeds the last kept one by more than ``gap``.

    Works on the slim (keys, position) table: a signal starts an island when
    no signal of its keys lies in the ``gap`` positions before it (an
    equi-join on (keys, position), so a busy symbol spreads over tasks); every
    signal takes the latest island start at or before it (a blocked running
    maximum); each island is then walked greedily as a sorted array; and the
    kept positions select the full signal rows.
    """
    keys = list(keys)
    slim = signals.select(*keys, POS).distinct()
    shadow = slim.select(*keys, F.explode(F.sequence(F.col(POS) + 1, F.col(POS) + gap)).alias(POS)).distinct()
    starts = slim.join(shadow, [*keys, POS], "left_anti").withColumn("_start", F.col(POS))
    marked = slim.join(starts, [*keys, POS], "left")
    marked = running_max(marked, keys, "_start", "_island", rows=rows)
    islands = marked.groupBy(*keys, "_island").agg(F.array_sort(F.collect_list(POS)).alias("_pos"))
    kept = F.aggregate(
        F.slice(F.col("_pos"), 2, F.greatest(F.size("_pos") - 1, F.lit(0))),
        F.slice(F.col("_pos"), 1, 1),
        lambda acc, p: F.when(p - F.element_at(acc, -1) > gap, F.concat(acc, F.array(p))).otherwise(acc),
    )
    kept_rows = islands.select(*keys, F.explode(kept).alias(POS))
    return signals.join(kept_rows, [*keys, POS], "left_semi")


def adaptive_stop(side: Column, high: Column, low: Column, close: Column,
                  wide: float = 0.0015, narrow: float = 0.0005,
                  wide_stop: float = 0.0010, narrow_stop: float = 0.0005) -> Column:
    """Stop distance from the signal bar's own range.

    ``d = close - low`` (long) or ``high - close`` (short); the stop is
    ``wide_stop`` if ``d >= wide``, ``narrow_stop`` if ``d <= narrow``, else
    ``d``. This is not a clamp: a wide range gets the smaller fixed stop.
    """
    d = F.when(side == "long", close - low).otherwise(high - close)
    return F.when(d >= wide, F.lit(wide_stop)).when(d <= narrow, F.lit(narrow_stop)).otherwise(d)


def reward_for_band(band: Column, rewards: dict[int, float]) -> Column:
    """Target-to-stop ratio for each band length, as a column."""
    expr = None
    for b, r in rewards.items():
        expr = F.when(band == b, F.lit(float(r))) if expr is None else expr.when(band == b, F.lit(float(r)))
    return expr
