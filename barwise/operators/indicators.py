"""Technical indicators on positioned bar series.

An ``Indicator`` declares what it needs: plain column expressions, window
columns over at most ``back`` earlier rows, linear recurrences, and final
expressions. ``add_indicators`` runs any number of them together: one halo
block pass for all window columns, one blocked scan for all recurrences.

Definitions (``i`` is the row position, ``c`` the close):

* log return of x: ``ln(x[i] / x[i-1])``, null at ``i = 0``.
* EMA(n): null for ``i < n-1``; mean of the first n closes at ``i = n-1``;
  then ``a * c + (1 - a) * prev`` with ``a = 2 / (n + 1)``.
* true range: ``max(high - low, |high - prev close|, |low - prev close|)``,
  null at ``i = 0``. ATR(n) (Wilder): null for ``i < n``; mean of
  ``tr[1..n]`` at ``i = n``; then ``tr / n + (1 - 1/n) * prev``.
* Bollinger(n, k): mean ± k population standard deviations of the last n
  closes, null while ``i < n - 1``.
* Heikin-Ashi: ``ha_close = (high + low + close + open) / 4``;
  ``ha_open[0] = (open + close) / 2``, then the mean of the previous
  ``ha_open`` and ``ha_close``; ``ha_high``/``ha_low`` are the max/min of
  high/low, open, close and ``ha_open``; flags compare ``ha_low`` and
  ``ha_high`` with ``ha_open``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barwise.operators.recurrence import Recurrence, linear_scan
from barwise.operators.series import (
    BLOCK,
    DEFAULT_BLOCK_ROWS,
    OWN,
    POS,
    block_window,
    dealt,
    own_rows,
    with_blocks,
)

OHLC = ("open", "high", "low", "close")
HA_COLUMNS = ("ha_close", "ha_open", "ha_high", "ha_low", "strong_bull", "strong_bear", "neutral")
# Flag of rows computed by an earlier run, and prefix of the columns that hold its recurrences.
KNOWN = "_known"
STATE = "state_"


@dataclass
class Indicator:
    """What one indicator needs from the shared passes."""

    outputs: list[str]
    back: int = 0
    fwd: int = 0
    prepare: dict[str, Column] = field(default_factory=dict)
    window: dict[str, Callable[[WindowSpec], Column]] = field(default_factory=dict)
    recurrences: list[Recurrence] = field(default_factory=list)
    finish: dict[str, Column] = field(default_factory=dict)
    temps: list[str] = field(default_factory=list)


def add_indicators(
    series: DataFrame,
    indicators: list[Indicator],
    by: str = "symbol",
    rows: int = DEFAULT_BLOCK_ROWS,
    resume: bool = False,
    short: bool = False,
) -> DataFrame:
    """Compute all ``indicators`` on a series positioned by ``with_positions``.

    With ``resume`` the series need not start at its first bar: rows flagged in
    ``KNOWN`` hold the recurrences' values of an earlier run in the columns named
    by ``state_columns``, and the rows after them go on from there. These columns
    come back filled for all rows, for the next run. With ``short`` each series is
    known to fit in one block, which saves cutting it and chaining the parts.
    """
    prepare: dict[str, Column] = {}
    window: dict[str, Callable[[WindowSpec], Column]] = {}
    recs: dict[str, Recurrence] = {}
    finish: dict[str, Column] = {}
    temps: list[str] = []
    for ind in indicators:
        prepare.update(ind.prepare)
        window.update(ind.window)
        for r in ind.recurrences:
            recs[r.name] = r
        finish.update(ind.finish)
        temps += [t for t in ind.temps if t not in temps]
    back = max([ind.back for ind in indicators] + [0])
    fwd = max([ind.fwd for ind in indicators] + [0])
    df = series.withColumns(prepare) if prepare else series
    if short:
        df = dealt(df, by).withColumns({BLOCK: F.lit(0), OWN: F.lit(True)})
    else:
        df = dealt(with_blocks(df, back, fwd, rows), by, BLOCK)
    w = block_window(by)
    for name, fn in window.items():
        df = df.withColumn(name, fn(w))
    df = own_rows(df)
    if resume:
        recs = {n: r.resumed(F.col(KNOWN), F.col(STATE + n)) for n, r in recs.items()}
    if recs:
        df = linear_scan(df, list(recs.values()), by, chained=not short)
    if resume:
        df = df.withColumns({STATE + n: F.col(n) for n in recs})
    for name, col in finish.items():
        df = df.withColumn(name, col)
    return df.drop(*temps, BLOCK)


def state_columns(indicators: list[Indicator]) -> list[str]:
    """Columns that carry the recurrences of ``indicators`` from one run to the next."""
    return list(dict.fromkeys(STATE + r.name for ind in indicators for r in ind.recurrences))


def _i() -> Column:
    return F.col(POS)


def log_return_of(col: str, name: str | None = None) -> Indicator:
    """One-bar log return of ``col``; null at the first bar."""
    name = name or f"log_{col}"
    return Indicator(
        outputs=[name],
        back=1,
        window={name: lambda w, c=col: F.log(F.try_divide(F.col(c), F.lag(c).over(w)))},
    )


def log_return_backfilled(col: str, name: str | None = None) -> Indicator:
    """Log return of ``col`` with the undefined first value taken from the second."""
    name = name or f"r_{col}"

    def build(w: WindowSpec, c: str = col) -> Column:
        back = F.log(F.try_divide(F.col(c), F.lag(c).over(w)))
        ahead = F.log(F.try_divide(F.lead(c).over(w), F.col(c)))
        return F.when(_i() == 0, ahead).otherwise(back)

    return Indicator(outputs=[name], back=1, fwd=1, window={name: build})


def ema(length: int, col: str = "close", name: str | None = None, first: int = 0) -> Indicator:
    """Exponential moving average seeded with the simple mean of the first n values.

    ``first`` is the position of the column's first value; rows before it don't count.
    """
    n = int(length)
    name = name or f"ema_{n}"
    a = 2.0 / (n + 1)
    i = _i() - first
    x = F.when(i >= 0, F.col(col)).otherwise(0.0) if first else F.col(col)
    factor = F.when(i <= n - 1, 1.0).otherwise(1.0 - a)
    term = F.when(i <= n - 1, x).otherwise(F.lit(a) * x)
    divisor = F.when(i == n - 1, float(n)).otherwise(1.0)
    raw = f"_rec_{name}"
    return Indicator(
        outputs=[name],
        recurrences=[Recurrence(raw, factor, term, divisor)],
        finish={name: F.when(i >= n - 1, F.col(raw))},
        temps=[raw],
    )


def sma(length: int, col: str = "close", name: str | None = None) -> Indicator:
    """Simple moving average of the last n values; null while fewer exist."""
    n = int(length)
    name = name or f"sma_{n}"
    return Indicator(
        outputs=[name],
        back=n - 1,
        window={name: lambda w, c=col, n=n: F.when(_i() >= n - 1, F.avg(c).over(w.rowsBetween(1 - n, 0)))},
    )


def true_range(name: str = "tr") -> Indicator:
    """True range against the previous close; null at the first bar."""

    def build(w: WindowSpec) -> Column:
        pc = F.lag("close").over(w)
        hi, lo = F.col("high"), F.col("low")
        return F.when(_i() > 0, F.greatest(hi - lo, F.abs(hi - pc), F.abs(lo - pc)))

    return Indicator(outputs=[name], back=1, window={name: build})


def wilder(name: str, x: Column, length: int, first: int = 0) -> Recurrence:
    """Wilder's smoothing of ``x``: the mean of the n rows after row ``first``, then ``x / n + (1 - 1/n) * prev``."""
    n, i = int(length), _i() - first
    return Recurrence(
        name,
        F.when(i <= 0, 0.0).when(i <= n, 1.0).otherwise(1.0 - 1.0 / n),
        F.when(i <= 0, 0.0).when(i <= n, x).otherwise(x / F.lit(float(n))),
        F.when(i == n, float(n)).otherwise(1.0),
    )


def atr(length: int, name: str | None = None, tr_col: str = "tr") -> Indicator:
    """Wilder's average true range, seeded with the mean of the first n ranges."""
    n = int(length)
    name = name or f"atr_{n}"
    base = true_range(tr_col)
    raw = f"_rec_{name}"
    return Indicator(
        outputs=[name],
        back=1,
        window=base.window,
        recurrences=[wilder(raw, F.col(tr_col), n)],
        finish={name: F.when(_i() >= n, F.col(raw))},
        temps=[raw] + ([tr_col] if tr_col != "tr" else []),
    )


def bollinger(length: int, k: float = 2.0, col: str = "close",
              upper: str | None = None, lower: str | None = None) -> Indicator:
    """Bollinger bands: mean ± k population deviations of the last n values."""
    n = int(length)
    upper = upper if upper is not None else f"bb_upper_{n}"
    lower = lower if lower is not None else f"bb_lower_{n}"
    mean, dev = f"_bb_mean_{n}_{col}", f"_bb_dev_{n}_{col}"
    window = {
        mean: lambda w, c=col, n=n: F.avg(c).over(w.rowsBetween(1 - n, 0)),
        dev: lambda w, c=col, n=n: F.stddev_pop(c).over(w.rowsBetween(1 - n, 0)),
    }
    ready = _i() >= n - 1
    finish = {}
    outputs = []
    if upper:
        finish[upper] = F.when(ready, F.col(mean) + F.lit(float(k)) * F.col(dev))
        outputs.append(upper)
    if lower:
        finish[lower] = F.when(ready, F.col(mean) - F.lit(float(k)) * F.col(dev))
        outputs.append(lower)
    return Indicator(outputs=outputs, back=n - 1, window=window, finish=finish, temps=[mean, dev])


def heikin_ashi() -> Indicator:
    """Heikin-Ashi candles and their strong-bull, strong-bear and neutral flags."""
    i = _i()
    ha_close = (F.col("high") + F.col("low") + F.col("close") + F.col("open")) / 4
    factor = F.when(i == 0, 0.0).otherwise(0.5)
    term = F.when(i == 0, (F.col("open") + F.col("close")) / 2).otherwise(F.col("_ha_prev_close") / 2)
    ha_open = F.col("ha_open")
    finish = {
        "ha_high": F.greatest(F.col("high"), F.col("open"), F.col("close"), ha_open),
        "ha_low": F.least(F.col("low"), F.col("open"), F.col("close"), ha_open),
        "strong_bull": (F.col("ha_low") == ha_open).cast("int"),
        "strong_bear": (F.col("ha_high") == ha_open).cast("int"),
    }
    finish["neutral"] = ((F.col("strong_bull") == 0) & (F.col("strong_bear") == 0)).cast("int")
    return Indicator(
        outputs=list(HA_COLUMNS),
        back=1,
        prepare={"ha_close": ha_close},
        window={"_ha_prev_close": lambda w: F.lag("ha_close").over(w)},
        recurrences=[Recurrence("ha_open", factor, term)],
        finish=finish,
        temps=["_ha_prev_close"],
    )


def rsi(length: int, col: str = "close", name: str | None = None) -> Indicator:
    """Relative strength index with Wilder smoothing, seeded like ATR."""
    n = int(length)
    name = name or f"rsi_{n}"
    delta = f"_rsi_delta_{n}_{col}"
    i = _i()
    window = {delta: lambda w, c=col: F.col(c) - F.lag(c).over(w)}
    recs = []
    for side, expr in (("up", F.greatest(F.col(delta), F.lit(0.0))), ("down", F.greatest(-F.col(delta), F.lit(0.0)))):
        recs.append(wilder(f"_rsi_{side}_{n}_{col}", expr, n))
    up, down = F.col(recs[0].name), F.col(recs[1].name)
    value = F.when(down == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + up / down))
    return Indicator(
        outputs=[name], back=1, window=window, recurrences=recs,
        finish={name: F.when(i >= n, value)}, temps=[delta, recs[0].name, recs[1].name],
    )


def midprice(length: int, name: str | None = None) -> Indicator:
    """Midpoint of the highest high and lowest low of the last n bars."""
    n = int(length)
    name = name or f"midprice_{n}"
    return Indicator(
        outputs=[name], back=n - 1,
        window={name: lambda w, n=n: F.when(
            _i() >= n - 1,
            (F.max("high").over(w.rowsBetween(1 - n, 0)) + F.min("low").over(w.rowsBetween(1 - n, 0))) / 2)},
    )


def macd(fast: int = 12, slow: int = 26) -> Indicator:
    """Difference of a fast and a slow exponential average of the close."""
    parts = [ema(fast, name="_macd_fast"), ema(slow, name="_macd_slow")]
    return Indicator(
        outputs=["macd"],
        recurrences=[r for p in parts for r in p.recurrences],
        finish=parts[0].finish | parts[1].finish | {"macd": F.col("_macd_fast") - F.col("_macd_slow")},
        temps=[*parts[0].temps, *parts[1].temps, "_macd_fast", "_macd_slow"],
    )


def macd_signal(length: int = 9, slow: int = 26) -> Indicator:
    """Exponential average of ``macd``, a column of the series by now, and their difference."""
    signal = ema(length, "macd", "macd_signal", first=slow - 1)
    return Indicator(
        outputs=["macd_signal", "macd_hist"],
        recurrences=signal.recurrences,
        finish=signal.finish | {"macd_hist": F.col("macd") - F.col("macd_signal")},
        temps=signal.temps,
    )


def _price_range(n: int) -> dict[str, Callable[[WindowSpec], Column]]:
    """Highest high and lowest low of the last n bars; null while fewer exist."""
    return {
        f"_hh_{n}": lambda w: F.when(_i() >= n - 1, F.max("high").over(w.rowsBetween(1 - n, 0))),
        f"_ll_{n}": lambda w: F.when(_i() >= n - 1, F.min("low").over(w.rowsBetween(1 - n, 0))),
    }


def williams_r(length: int = 14, name: str = "williams_r") -> Indicator:
    """Williams %R: how far the close lies below the highest high, from 0 to -100; null without a range."""
    n = int(length)
    hh, ll = F.col(f"_hh_{n}"), F.col(f"_ll_{n}")
    return Indicator(
        outputs=[name], back=n - 1, window=_price_range(n),
        finish={name: F.try_divide(-100.0 * (hh - F.col("close")), hh - ll)}, temps=[f"_hh_{n}", f"_ll_{n}"],
    )


def stochastic(length: int = 14, smooth: int = 3) -> Indicator:
    """Slow stochastic: the close's place in the range of n bars, averaged once (k) and twice (d).

    Null unless all bars and ranges that an average needs exist.
    """
    n, m = int(length), int(smooth)
    hh, ll = F.col(f"_hh_{n}"), F.col(f"_ll_{n}")

    def mean(col: str) -> Callable[[WindowSpec], Column]:
        def build(w: WindowSpec) -> Column:
            last = w.rowsBetween(1 - m, 0)
            return F.when(F.count(col).over(last) == m, F.avg(col).over(last))
        return build

    window = _price_range(n) | {
        "_stoch": lambda w: F.try_divide(100.0 * (F.col("close") - ll), hh - ll),
        "stoch_k": mean("_stoch"),
        "stoch_d": mean("stoch_k"),
    }
    return Indicator(outputs=["stoch_k", "stoch_d"], back=n - 1 + 2 * (m - 1), window=window,
                     temps=[f"_hh_{n}", f"_ll_{n}", "_stoch"])


def cci(length: int = 14, name: str = "cci") -> Indicator:
    """Commodity channel index: the typical price's distance from its mean, in 0.015 mean distances.

    Null while fewer than n bars exist and where all their typical prices are equal.
    """
    n = int(length)
    p, mean = F.col("_typical"), F.col(f"_cci_mean_{n}")

    def build(w: WindowSpec) -> Column:
        last = w.rowsBetween(1 - n, 0)
        spread = F.aggregate(F.collect_list(p).over(last), F.lit(0.0), lambda total, x: total + F.abs(x - mean)) / n
        return F.when((_i() >= n - 1) & (F.min(p).over(last) < F.max(p).over(last)), (p - mean) / (0.015 * spread))

    return Indicator(
        outputs=[name], back=n - 1,
        prepare={"_typical": (F.col("high") + F.col("low") + F.col("close")) / 3},
        window={f"_cci_mean_{n}": lambda w: F.avg(p).over(w.rowsBetween(1 - n, 0)), name: build},
        temps=["_typical", f"_cci_mean_{n}"],
    )


def directional(length: int = 14) -> Indicator:
    """Wilder's directional indicators: smoothed upward and downward moves in percent of the average true range."""
    n = int(length)
    base = atr(n, "_di_atr", "_di_tr")
    range_ = F.col("_di_atr")

    def moves(w: WindowSpec) -> tuple[Column, Column]:
        return F.col("high") - F.lag("high").over(w), F.lag("low").over(w) - F.col("low")

    def move(own: int) -> Callable[[WindowSpec], Column]:
        def build(w: WindowSpec) -> Column:
            x, other = moves(w)[own], moves(w)[1 - own]
            return F.when((x > other) & (x > 0), x).otherwise(0.0)
        return build

    share = lambda raw: F.when(range_ == 0, 0.0).when(_i() >= n, 100.0 * F.col(raw) / range_)
    return Indicator(
        outputs=["plus_di", "minus_di"],
        back=1,
        window=base.window | {"_up_move": move(0), "_down_move": move(1)},
        recurrences=[*base.recurrences, wilder("_rec_up", F.col("_up_move"), n), wilder("_rec_down", F.col("_down_move"), n)],
        finish=base.finish | {"plus_di": share("_rec_up"), "minus_di": share("_rec_down")},
        temps=[*base.temps, "_di_atr", "_up_move", "_down_move", "_rec_up", "_rec_down"],
    )


def adx(length: int = 14) -> Indicator:
    """Average directional index of ``plus_di`` and ``minus_di``, columns of the series by now."""
    n = int(length)
    plus, minus = F.col("plus_di"), F.col("minus_di")
    dx = F.when(plus + minus == 0, 0.0).otherwise(100.0 * F.abs(plus - minus) / (plus + minus))
    return Indicator(
        outputs=["adx"], prepare={"_dx": dx}, recurrences=[wilder("_rec_adx", F.col("_dx"), n, first=n - 1)],
        finish={"adx": F.when(_i() >= 2 * n - 1, F.col("_rec_adx"))}, temps=["_dx", "_rec_adx"],
    )


def balance_of_power(name: str = "bop") -> Indicator:
    """(close - open) / (high - low); null for a bar with no range."""
    return Indicator(
        outputs=[name],
        prepare={name: F.try_divide(F.col("close") - F.col("open"), F.col("high") - F.col("low"))},
    )


def doji(threshold: float = 0.1, name: str = "doji") -> Indicator:
    """1 when the body is at most ``threshold`` of the bar's range, else 0."""
    body = F.abs(F.col("close") - F.col("open"))
    rng = F.col("high") - F.col("low")
    return Indicator(outputs=[name], prepare={name: (body <= F.lit(threshold) * rng).cast("int")})


def ema_distance(lengths=(50, 100, 200), names=("ema_short", "ema_mid", "ema_long"), col: str = "close") -> list[Indicator]:
    """EMAs of ``col`` for ``lengths`` and their distances ``ema - close`` (in that order)."""
    specs = [ema(n, col) for n in lengths]
    specs.append(Indicator(
        outputs=list(names),
        finish={name: F.col(f"ema_{n}") - F.col(col) for n, name in zip(lengths, names)},
    ))
    return specs
