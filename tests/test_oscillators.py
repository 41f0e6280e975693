"""Oscillators and directional index against plain loops."""

import math

import pytest

from barwise.plans import indicators as jobs
from barwise.sources.tables import load


def _ema(values, n):
    """Exponential averages over the rows that have a value."""
    out, seen, last = [], [], None
    for v in values:
        if v is None:
            out.append(None)
            continue
        seen.append(v)
        if len(seen) == n:
            last = sum(seen) / n
        elif len(seen) > n:
            last = 2 / (n + 1) * v + (1 - 2 / (n + 1)) * last
        out.append(last)
    return out


def _less(a, b):
    return [None if x is None or y is None else x - y for x, y in zip(a, b, strict=True)]


def _mean3(values):
    return [None if i < 2 or None in values[i - 2:i + 1] else sum(values[i - 2:i + 1]) / 3 for i in range(len(values))]


def _oscillators(h, lo, c):
    macd = _less(_ema(c, 12), _ema(c, 26))
    signal = _ema(macd, 9)
    raw, will, cci = [], [], []
    typical = [(x + y + z) / 3 for x, y, z in zip(h, lo, c, strict=True)]
    for i in range(len(c)):
        if i < 13:
            raw.append(None), will.append(None), cci.append(None)
            continue
        hh, ll, p = max(h[i - 13:i + 1]), min(lo[i - 13:i + 1]), typical[i - 13:i + 1]
        raw.append(None if hh == ll else 100 * (c[i] - ll) / (hh - ll))
        will.append(None if hh == ll else -100 * (hh - c[i]) / (hh - ll))
        m = sum(p) / 14
        cci.append(None if min(p) == max(p) else (p[-1] - m) / (0.015 * sum(abs(x - m) for x in p) / 14))
    k = _mean3(raw)
    return {"macd": macd, "macd_signal": signal, "macd_hist": _less(macd, signal), "stoch_k": k, "stoch_d": _mean3(k),
            "cci": cci, "williams_r": will}


def _wilder(values, first):
    """Mean of 14 values from ``first`` on, then Wilder's smoothing."""
    out, last = [None] * len(values), None
    for i in range(first + 13, len(values)):
        last = sum(values[first:i + 1]) / 14 if last is None else values[i] / 14 + 13 / 14 * last
        out[i] = last
    return out


def _trend(h, lo, c):
    up, down, tr = [0.0], [0.0], [0.0]
    for i in range(1, len(c)):
        u, d = h[i] - h[i - 1], lo[i - 1] - lo[i]
        up.append(u if u > d and u > 0 else 0.0)
        down.append(d if d > u and d > 0 else 0.0)
        tr.append(max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])))
    up, down, tr = (_wilder(x, 1) for x in (up, down, tr))
    plus, minus = ([None if t is None else 0.0 if t == 0 else 100 * x / t for x, t in zip(m, tr, strict=True)] for m in (up, down))
    dx = [0.0 if not p and not m else 100 * abs(p - m) / (p + m) for p, m in zip(plus, minus, strict=True)]
    return {"plus_di": plus, "minus_di": minus, "adx": _wilder(dx, 14)}


def _check(spark, folder, job, loops):
    got = job(spark, folder).orderBy("symbol", "ts").toPandas()
    rates = load(spark, folder, "rates").toPandas()
    rates = rates[(rates[["open", "high", "low", "close"]] > 0).all(axis=1)].drop_duplicates(["symbol", "time"])
    assert len(got) == len(rates)
    for symbol, g in rates.sort_values(["symbol", "time"]).groupby("symbol"):
        part = got[got.symbol == symbol]
        for column, values in loops(*(g[k].tolist() for k in ("high", "low", "close"))).items():
            for a, b in zip(part[column].tolist(), values, strict=True):
                if b is None:
                    assert a is None or math.isnan(a), (symbol, column, a)
                else:
                    assert a == pytest.approx(b, rel=1e-7, abs=1e-9), (symbol, column)


@pytest.mark.parametrize("job, loops", [(jobs.oscillator_table, _oscillators), (jobs.directional_index, _trend)])
def test_match_loops(spark, sf0001, job, loops):
    _check(spark, sf0001, job, loops)


@pytest.mark.parametrize("job, loops", [(jobs.oscillator_table, _oscillators), (jobs.directional_index, _trend)])
def test_match_loops_with_small_blocks(spark, sf0001, small_blocks, job, loops):
    _check(spark, sf0001, job, loops)


@pytest.mark.parametrize("job", [jobs.oscillator_table, jobs.directional_index])
def test_short_series_are_neither_chained_nor_stored_whole(spark, sf0001, job):
    """Series of one block need no values from other blocks, and columns that no indicator reads stay behind."""
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "tick_volume" not in plan
