"""Registry indicators of every input kind against plain loops."""

import math

import pytest

from barwise.operators.registry import grid_column_name, lookup, register_indicator, registered
from barwise.plans import indicators as jobs
from barwise.sources.tables import load


def _loops(g):
    o, h, lo, c = (g[k].tolist() for k in ("open", "high", "low", "close"))
    n = len(c)
    rsi = [None] * n
    up = down = 0.0
    for i in range(1, n):
        d = c[i] - c[i - 1]
        u, v = max(d, 0.0), max(-d, 0.0)
        if i < 14:
            up, down = up + u, down + v
        elif i == 14:
            up, down = (up + u) / 14, (down + v) / 14
        else:
            up, down = (1 - 1 / 14) * up + u / 14, (1 - 1 / 14) * down + v / 14
        if i >= 14:
            rsi[i] = 100.0 if down == 0 else 100.0 - 100.0 / (1.0 + up / down)
    mid = [None if i < 9 else (max(h[i - 9:i + 1]) + min(lo[i - 9:i + 1])) / 2 for i in range(n)]
    tr = [None] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, n)]
    bop = [None if h[i] == lo[i] else (c[i] - o[i]) / (h[i] - lo[i]) for i in range(n)]
    doji = [1 if abs(c[i] - o[i]) <= 0.1 * (h[i] - lo[i]) else 0 for i in range(n)]
    return {"rsi_14": rsi, "midprice_10": mid, "true_range": tr, "bop": bop, "doji": doji}


def test_registry_indicators_match_loops(spark, sf001):
    got = jobs.registry_indicators(spark, sf001).orderBy("symbol", "ts").toPandas()
    rates = load(spark, sf001, "rates").toPandas()
    rates = rates[(rates[["open", "high", "low", "close"]] > 0).all(axis=1)].drop_duplicates(["symbol", "time"])
    for sym, g in rates.sort_values(["symbol", "time"]).groupby("symbol"):
        want = _loops(g)
        part = got[got.symbol == sym].reset_index(drop=True)
        for col, vals in want.items():
            for a, b in zip(part[col].tolist(), vals):
                if b is None:
                    assert a is None or (isinstance(a, float) and math.isnan(a)), (col, a)
                else:
                    assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (col, a, b)


def test_registry_lookup_and_names():
    assert {"ema", "sma", "rsi", "bbu", "midprice", "atr", "true_range", "bop", "doji"} <= set(registered())
    assert grid_column_name("bbu", {"length": 20, "k": 3.0}) == "bbu_length_20_k_3"
    with pytest.raises(KeyError):
        lookup("no_such_indicator")
    with pytest.raises(ValueError):
        register_indicator("bad", "xyz", lambda **kw: None)
