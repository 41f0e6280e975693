"""Band signals, debouncing, brackets and trade outcomes against plain pandas loops."""

import math

import numpy as np
import pandas as pd
import pytest

from barwise.plans import signals as jobs
from barwise.sources.tables import load


def _reference(spark, data_dir):
    rates = load(spark, data_dir, "rates").toPandas()
    rates = rates[(rates[["open", "high", "low", "close"]] > 0).all(axis=1)].drop_duplicates(["symbol", "time"])
    out = []
    for sym, g in rates.sort_values(["symbol", "time"]).groupby("symbol"):
        g = g.reset_index(drop=True)
        c, h, lo = g["close"].to_numpy(), g["high"].to_numpy(), g["low"].to_numpy()
        n = len(g)
        ema = [None] * n
        if n >= 200:
            s = 0.0
            for k in range(200):
                s += c[k]
            ema[199] = s / 200
            a = 2 / 201
            for k in range(200, n):
                ema[k] = (1 - a) * ema[k - 1] + a * c[k]
        for band in (10, 20):
            m = pd.Series(c).rolling(band).mean().to_numpy()
            sd = pd.Series(c).rolling(band).std(ddof=0).to_numpy()
            for k in range(n):
                if ema[k] is None or np.isnan(m[k]):
                    continue
                up, dn = m[k] + 2 * sd[k], m[k] - 2 * sd[k]
                side = "short" if (h[k] > up and ema[k] > c[k]) else ("long" if (lo[k] < dn and ema[k] < c[k]) else None)
                if side:
                    out.append((sym, band, side, k, n, c[k], h[k], lo[k]))
    sig = pd.DataFrame(out, columns=["symbol", "band", "side", "i", "n", "c", "h", "lo"])
    kept = []
    for _, g in sig.sort_values("i").groupby(["symbol", "band", "side"]):
        last = None
        for r in g.itertuples(index=False):
            if last is None or r.i - last > 3:
                kept.append(r)
                last = r.i
    return sig, pd.DataFrame(kept), rates


@pytest.fixture(scope="module")
def reference(spark, sf001):
    return _reference(spark, sf001)


def test_band_signals(spark, sf001, reference):
    sig, _, _ = reference
    got = {(r.symbol, r.band, r.side, r.i) for r in jobs.band_signals(spark, sf001).collect()}
    want = set(zip(sig.symbol, sig.band, sig.side, sig.i))
    # band edges are sums of floats: allow a handful of rounding flips, no more
    assert len(got ^ want) <= max(2, len(want) // 500), sorted(got ^ want)[:10]


def test_debounce_and_outcomes(spark, sf001, reference):
    _, _, rates = reference
    # debounce the Spark signal set itself, so band-edge rounding plays no part
    prices = {s: g.sort_values("time").reset_index(drop=True) for s, g in rates.groupby("symbol")}
    rows = []
    for r in jobs.band_signals(spark, sf001).collect():
        p = prices[r.symbol]
        rows.append((r.symbol, r.band, r.side, r.i, len(p), p.close[r.i], p.high[r.i], p.low[r.i]))
    sig = pd.DataFrame(rows, columns=["symbol", "band", "side", "i", "n", "c", "h", "lo"])
    kept = []
    for _, g in sig.sort_values("i").groupby(["symbol", "band", "side"]):
        last = None
        for r in g.itertuples(index=False):
            if last is None or r.i - last > 3:
                kept.append(r)
                last = r.i
    kept = pd.DataFrame(kept)
    got = {(r.symbol, r.band, r.side, r.i) for r in jobs.debounced_signals(spark, sf001).collect()}
    assert got == set(zip(kept.symbol, kept.band, kept.side, kept.i))
    # outcomes with adaptive brackets over bars i+1..i+14, only where i + 15 < N
    want = {}
    for r in kept.itertuples(index=False):
        if not r.i + 15 < r.n:
            continue
        d = (r.c - r.lo) if r.side == "long" else (r.h - r.c)
        stop = 0.0010 if d >= 0.0015 else (0.0005 if d <= 0.0005 else d)
        target = (1.5 if r.band == 10 else 1.0) * stop
        fut = prices[r.symbol].iloc[r.i + 1: r.i + 15]

        def first(mask):
            idx = np.flatnonzero(mask.to_numpy())
            return idx[0] + 1 if len(idx) else 15

        bt, bs = first(fut.high > r.c + target), first(fut.low <= r.c - stop)
        st, ss = first(fut.low < r.c - target), first(fut.high >= r.c + stop)
        if r.side == "long":
            want[(r.symbol, r.band, r.side, r.i)] = 0 if (bt < 15 and bt <= bs) else 2
        else:
            want[(r.symbol, r.band, r.side, r.i)] = 1 if st < ss else 2
    out = jobs._outcomes(spark, sf001).select("symbol", "band", "side", "i", "outcome").collect()
    got = {(r.symbol, r.band, r.side, r.i): r.outcome for r in out}
    assert got == want
    assert not math.isnan(len(got))
