"""Barrier outcome labels: 0 buy, 1 sell, 2 hold.

Each anchor bar gets ``future``, the (high, low) of the following bars, from
one window frame ``rowsBetween(1, h)`` on blocked series. Labels are array
expressions on that path, evaluated in the JVM. For horizon bars
``k = 1..h`` and entry close ``c`` the first-hit positions are (``h + 1``
when never hit)::

    buy target   first high >  c + tp      buy stop   first low  <= c - sl
    sell target  first low  <  c - tp      sell stop  first high >= c + sl

Targets are strict and stops trigger on equality; levels are computed in
double exactly as written. The four rules disagree on ordinary paths on
purpose, so they stay separate.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.series import DEFAULT_BLOCK_ROWS, LEN, POS, windowed

BUY, SELL, HOLD = 0, 1, 2


def with_future(series: DataFrame, h: int, by: str = "symbol", rows: int = DEFAULT_BLOCK_ROWS,
                name: str = "future", start: int = 1) -> DataFrame:
    """Add ``future``: structs (high, low) of bars ``i+start .. i+h``, oldest first."""
    return windowed(
        series,
        {name: lambda w: F.collect_list(F.struct("high", "low")).over(w.rowsBetween(start, h))},
        back=max(0, -start),
        fwd=h,
        by=by,
        rows=rows,
    )


def full_horizon(series: DataFrame, h: int) -> Column:
    """True where bars ``i+1 .. i+h`` all exist."""
    return F.col(POS) + F.lit(h) <= F.col(LEN) - 1


def _col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def label_full_horizon(close: Column, future: Column, sl, tp, prefer: str = "buy") -> Column:
    """Buy if the target is hit and the stop is hit nowhere in the horizon (even
    after the target); otherwise the mirror test for sell; otherwise hold.
    ``prefer="sell"`` tests sell first.
    """
    sl, tp = _col(sl), _col(tp)
    buy = F.exists(future, lambda x: x["high"] > close + tp) & ~F.exists(future, lambda x: x["low"] <= close - sl)
    sell = F.exists(future, lambda x: x["low"] < close - tp) & ~F.exists(future, lambda x: x["high"] >= close + sl)
    if prefer == "sell":
        return F.when(sell, SELL).when(buy, BUY).otherwise(HOLD)
    return F.when(buy, BUY).when(sell, SELL).otherwise(HOLD)


def with_first_hits(close: Column, future: Column, sl, tp, h, rule: Callable[[Column], Column]) -> Column:
    """Apply ``rule`` to the first bars that hit each barrier: ``bt`` and ``bs`` are
    the buy target and stop, ``st`` and ``ss`` the sell ones, ``never`` stands for no hit.

    Only the first ``h`` bars of ``future`` count. The positions lie in an
    array of one struct, so that the rule reads them without computing them again.
    """
    sl, tp = _col(sl), _col(tp)
    never = F.least(F.size(future), h if isinstance(h, Column) else F.lit(h)).cast("long") + 1

    def first(pred) -> Column:
        # The added last element stands for "never", so the path is searched once.
        return F.least(F.array_position(F.concat(F.transform(future, pred), F.array(F.lit(True))), True), never)

    hits = F.struct(
        first(lambda x: x["high"] > close + tp).alias("bt"), first(lambda x: x["low"] <= close - sl).alias("bs"),
        first(lambda x: x["low"] < close - tp).alias("st"), first(lambda x: x["high"] >= close + sl).alias("ss"), never.alias("never"))
    return F.transform(F.array(hits), rule)[0]


def label_first_touch(close: Column, future: Column, sl, tp, h) -> Column:
    """Sell if its target comes strictly before its stop and no later than the
    buy target; else buy if its target comes strictly before its stop; else hold.
    A bar touching target and stop together is no win.

    Several horizons ``h`` can share one path; ``sl``, ``tp`` and ``h`` may be
    columns or numbers.
    """
    return with_first_hits(close, future, sl, tp, h, lambda p: F.when(
        (p["st"] < p["ss"]) & (p["st"] <= p["bt"]), SELL).when(p["bt"] < p["bs"], BUY).otherwise(HOLD))


def label_last_touch(close: Column, future: Column, sl, tp, h: int | None = None) -> Column:
    """Scan the whole horizon; every bar may assign and the last assignment wins.

    Bar k assigns buy if its high clears the buy target and the buy stop has
    not been touched at bars 1..k (else nothing); otherwise sell if its low
    clears the sell target and the sell stop has not been touched at bars
    1..k (else nothing); otherwise hold. No assignment at all means hold.
    One ``aggregate`` pass carries the two stop flags and the label.
    """
    sl_c, tp_c = _col(sl), _col(tp)
    start = F.struct(F.lit(False).alias("bs"), F.lit(False).alias("ss"), F.lit(None).cast("int").alias("lab"))

    def step(acc, x):
        bs = acc["bs"] | (x["low"] <= close - sl_c)
        ss = acc["ss"] | (x["high"] >= close + sl_c)
        lab = (
            F.when(x["high"] > close + tp_c, F.when(~bs, F.lit(BUY)).otherwise(acc["lab"]))
            .when(x["low"] < close - tp_c, F.when(~ss, F.lit(SELL)).otherwise(acc["lab"]))
            .otherwise(F.lit(HOLD))
        )
        return F.struct(bs.alias("bs"), ss.alias("ss"), lab.alias("lab"))

    return F.coalesce(F.aggregate(future, start, step)["lab"], F.lit(HOLD)).cast("int")


def signal_trade_outcome(side: Column, close: Column, future: Column, stop: Column, target: Column,
                         never: int, same_bar: str = "asymmetric") -> Column:
    """Outcome of a band signal's own-side trade with its own stop and target.

    ``long`` wins (0) if the buy target is hit (before ``never``) no later than
    the buy stop; ``short`` wins (1) if the sell target comes strictly before
    the sell stop; anything else is 2. So a same-bar tie wins for longs and
    loses for shorts; ``same_bar="stop"`` makes both lose.
    """
    def rule(p: Column) -> Column:
        long_win = (p["bt"] < p["bs"]) if same_bar == "stop" else (p["bt"] < p["never"]) & (p["bt"] <= p["bs"])
        return (F.when((side == "long") & long_win, F.lit(BUY)).when((side == "short") & (p["st"] < p["ss"]), F.lit(SELL))
                .otherwise(F.lit(HOLD)).cast("int"))

    return with_first_hits(close, future, stop, target, never - 1, rule)


def label_anchors(series: DataFrame, h: int, rules: dict[str, Callable[[Column, Column], Column]], by: str = "symbol",
                  rows: int = DEFAULT_BLOCK_ROWS, include_entry: bool = False) -> DataFrame:
    """Label every bar with a full ``h``-bar horizon by each rule in ``rules``.

    ``rules`` maps output names to functions ``(close, future) -> Column``.
    With ``include_entry`` the path starts at the entry bar itself (whose high
    and low come before the entry close), so it holds ``h + 1`` bars.
    """
    start = 0 if include_entry else 1
    out = with_future(series, h, by, rows, start=start).filter(full_horizon(series, h))
    return out.withColumns({k: fn(F.col("close"), F.col("future")).cast("int") for k, fn in rules.items()})
