"""Separation of two groups against counting all pairs, and reports over made-up tables."""

import math
from datetime import date, datetime, timedelta

import numpy as np

from barwise.operators.separation import separation
from barwise.plans.backtest import daily_balance, in_account_currency
from barwise.plans.selection import label_separation

T0 = datetime(2025, 1, 6)


def _auc(first, other):
    return sum((a > b) + (a == b) / 2 for a in first for b in other) / (len(first) * len(other)) if first and other else None


def test_separation_equals_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [("example", v, f) for v, f in ((3.0, True), (1.0, True), (2.0, False), (1.0, False))]
    rows += [("many", float(v), bool(f)) for v, f in zip(rng.normal(size=700).round(2), rng.random(700) < 0.3, strict=True)]
    rows += [("flag", float(v), bool(f)) for v, f in zip(rng.integers(0, 2, 300), rng.random(300) < 0.5, strict=True)]
    rows += [("one side", 1.0, True), ("example", None, True), ("example", 1.0, None), (None, 1.0, True), ("nothing", None, False)]
    got = {r.key: r for r in separation(spark.createDataFrame(rows, "key string, v double, first boolean"), ["key"], "v", "first").collect()}
    assert got.keys() == {"example", "many", "flag", "one side"} and got["example"].auc == 0.625 and got["one side"].auc is None
    for key in ("many", "flag"):
        first, other = ([v for k, v, f in rows if k == key and f is side] for side in (True, False))
        assert (got[key].firsts, got[key].others) == (len(first), len(other)) and math.isclose(got[key].auc, _auc(first, other))


def test_negated_indicator_turns_round(spark):
    rng = np.random.default_rng(5)
    rows = [("AB"[k % 2], T0 + timedelta(minutes=15 * k), float(rng.normal()), int(rng.integers(0, 3))) for k in range(200)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, up double, label int")
    table = bars.selectExpr("symbol", "ts", "up", "-up AS down")
    got = {(r.symbol, r.indicator): r for r in label_separation([table.select("symbol", "ts", "up"), table.select("symbol", "ts", "down")], bars).collect()}
    for symbol in "AB":
        first, other = ([u for s, _, u, label in rows if s == symbol and label == side] for side in (0, 1))
        assert math.isclose(got[symbol, "up"].auc, _auc(first, other)) and math.isclose(got[symbol, "down"].auc, 1 - got[symbol, "up"].auc)


def test_profits_become_dollars(spark):
    """Quotes are made up: dollars themselves, a pair sold for dollars, one bought with them, one without any way, an unknown symbol."""
    pairs = spark.createDataFrame([("EURUSD", "EUR", "USD"), ("EURGBP", "EUR", "GBP"), ("GBPUSD", "GBP", "USD"), ("USDJPY", "USD", "JPY"), ("EURCHF", "EUR", "CHF")],
                                  "symbol string, base string, quote string")
    at = lambda hours: T0 + timedelta(hours=hours)
    ticks = spark.createDataFrame([("GBPUSD", at(0), 1, 1.25, 1.5), ("GBPUSD", at(0), 2, 2.0, 2.5), ("GBPUSD", at(30), 3, 4.0, 4.0), ("GBPUSD", at(1), 4, 9.0, 8.0),
                                   ("USDJPY", at(1), 5, 90.0, 100.0)], "symbol string, ts timestamp, tick_id long, bid double, ask double")
    outcomes = spark.createDataFrame([
        ("m", "EURUSD", "win", at(2), 5.0), ("m", "EURGBP", "win", at(3), 10.0), ("m", "USDJPY", "loss", at(4), -300.0), ("m", "USDJPY", "loss", at(0), -300.0),
        ("m", "EURCHF", "win", at(5), 7.0), ("m", "XAUUSD", "win", at(5), None), ("m", "EURGBP", "loss", at(30), -1.0), ("m", "EURUSD", "open", None, None),
        ("other", "EURCHF", "win", at(5), 7.0)], "model string, symbol string, outcome string, exit_ts timestamp, profit double")
    got = sorted(map(tuple, daily_balance(in_account_currency(outcomes, ticks, pairs)).collect()))
    assert got == [("m", date(2025, 1, 6), 3, 3, 22.0, 22.0), ("m", date(2025, 1, 7), 1, 0, -4.0, 18.0), ("other", date(2025, 1, 6), 0, 1, 0.0, 0.0)]
