"""Backtests against plain loops over made-up trades and quotes."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import passage
from barwise.operators.drawdown import deepest_fall

T0 = datetime(2025, 1, 6)


def test_first_entry_reaching_a_level():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 17, 100):
        low = rng.normal(size=size)
        high = low + rng.uniform(0, 1, size)
        start, down, up = rng.integers(0, size + 1, 200), rng.normal(-2, 1, 200), rng.normal(3, 1, 200)
        got = passage.RangeExtremes(low, high).first_reaching(start, down, up)
        assert got.tolist() == [next((k for k in range(s, size) if low[k] <= d or high[k] >= u), size) for s, d, u in zip(start, down, up, strict=True)]


@pytest.mark.parametrize("at_once", [passage.TRADES_AT_ONCE, 7])
def test_exits_equal_a_plain_loop(spark, monkeypatch, at_once):
    """Prices on a coarse grid hit levels exactly; quotes share times, pause for days, and one symbol has none."""
    monkeypatch.setattr(passage, "TRADES_AT_ONCE", at_once)
    rng = np.random.default_rng(2)
    quotes = []
    for symbol in "AB":
        at, price = T0, 100
        for k in range(1500):
            at += timedelta(seconds=int(rng.choice([0, 7, 60, 900, 90_000], p=[0.2, 0.5, 0.2, 0.095, 0.005])))
            price += int(rng.integers(-1, 2))
            quotes.append((symbol, at, k, price / 10, (price + int(rng.integers(0, 3))) / 10))
    trades = []
    for k in range(120):
        side, price, away = ("buy", "sell")[k % 2], 10 + int(rng.integers(-20, 20)) / 10, int(rng.integers(1, 30)) / 10
        sign = 1 if side == "buy" else -1
        trades.append(("ABC"[k % 3], T0 + timedelta(seconds=900 * int(rng.integers(0, 300))), side, price - sign * away, price + sign * away, k))
    trades += [("A", T0, "none", 1.0, 2.0, 900), ("A", None, "buy", 1.0, 2.0, 901), (None, T0, "buy", 1.0, 2.0, 902), ("A", T0, "buy", None, 2.0, 903)]
    df = spark.createDataFrame([*trades, trades[0]], "symbol string, at timestamp, side string, sl double, tp double, id long")
    got = passage.trade_exits(df, spark.createDataFrame(quotes, "symbol string, ts timestamp, tick_id long, bid double, ask double"), "at").collect()

    def end(symbol, entry, side, sl, tp, _):
        if side == "none" or None in (symbol, entry, sl):
            return None
        for s, at, tick, bid, ask in sorted(quotes, key=lambda q: (q[1], q[2])):
            if s == symbol and at > entry:
                price, lost, won = (bid, bid <= sl, bid > tp) if side == "buy" else (ask, ask >= sl, ask < tp)
                if lost or won:
                    return at, tick, price, not lost
        return None

    assert {r.id: r.exit and tuple(r.exit) for r in got} == {t[-1]: end(*t) for t in trades} and len(got) == len(trades)
    assert len({r.exit and r.exit.won for r in got}) == 3


@pytest.mark.parametrize("block", [60, 3600, 7 * 86_400])
def test_deepest_fall_equals_a_plain_loop(spark, block):
    rng = np.random.default_rng(3)
    rows = [("example", T0 + timedelta(hours=k), float(v)) for k, v in enumerate([5, -3, -4, 6])]
    rows += [("falls", T0, -2.0), ("rises", T0, 2.0), ("nothing", None, None), ("unknown", T0, None)]
    for key in ("a", "b"):
        rows += [(key, T0 + timedelta(minutes=int(rng.integers(0, 400))), float(rng.integers(-9, 10))) for _ in range(300)]
    got = {r.key: (r.total, r.fall) for r in deepest_fall(spark.createDataFrame(rows, "key string, at timestamp, gain double"), ["key"], "at", "gain", block).collect()}
    want = {}
    for key in {r[0] for r in rows} - {"nothing", "unknown"}:
        total = high = fall = 0.0
        own = [r for r in rows if r[0] == key]
        for at in sorted({r[1] for r in own}):
            total += sum(r[2] for r in own if r[1] == at)
            high, fall = max(high, total), max(fall, max(high, total) - total)
        want[key] = (total, fall)
    assert got == want and got["example"] == (4.0, 7.0)


def test_trade_that_stays_open_for_two_weeks(spark):
    quotes = spark.range(20_000).select(F.lit("A").alias("symbol"), F.timestamp_seconds(F.col("id") * 60).alias("ts"), F.col("id").alias("tick_id"),
                                        (1 + F.col("id") / 20_000).alias("bid"), (1 + F.col("id") / 20_000).alias("ask"))
    trades = spark.sql("select 'A' symbol, timestamp_seconds(900) at, 'buy' side, 0.5D sl, 1.9D tp")
    found = passage.trade_exits(trades, quotes, "at").first().exit
    assert found.won and found.tick_id == 18_001
