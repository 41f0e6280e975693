import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators.series import with_positions
from barwise.plans import indicators as jobs
from barwise.sources.rates import rate_series
from barwise.sources.tables import load
from tests.bars import bars


def _run(spark, df, specs, rows=262_144):
    out = ind.add_indicators(with_positions(df), specs, rows=rows)
    return out.orderBy("symbol", "ts").toPandas()


def test_heikin_ashi_and_atr_hand_case(spark):
    rows = [(10, 12, 9, 11), (11, 14, 11, 13), (11, 11, 8, 9), (10.5625,) * 4]
    for block in (262_144, 1, 2):
        got = _run(spark, bars(spark, rows), [ind.heikin_ashi(), ind.true_range(), ind.atr(2)], rows=block)
        assert got["ha_close"].tolist() == [10.5, 12.25, 9.75, 10.5625]
        assert got["ha_open"].tolist() == [10.5, 10.5, 11.375, 10.5625]
        assert got["ha_high"].tolist() == [12, 14, 11.375, 10.5625]
        assert got["ha_low"].tolist() == [9, 10.5, 8, 10.5625]
        assert got[["strong_bull", "strong_bear", "neutral"]].values.tolist() == [
            [0, 0, 1], [1, 0, 0], [0, 1, 0], [1, 1, 0]]
        assert got["tr"].isna().tolist() == [True, False, False, False]
        assert got["tr"].tolist()[1:] == [3, 5, 1.5625]
        assert got["atr_2"].isna().tolist() == [True, True, False, False]
        assert got["atr_2"].tolist()[2:] == [4, 2.78125]


def test_ema_hand_case(spark):
    rows = [(c, c, c, c) for c in (1, 2, 3, 4, 5)]
    for block in (262_144, 1, 2, 3):
        got = _run(spark, bars(spark, rows), [ind.ema(3)], rows=block)
        vals = got["ema_3"].tolist()
        assert math.isnan(vals[0]) and math.isnan(vals[1])
        assert vals[2:] == [2, 3, 4]


def test_short_series_has_null_ema(spark):
    got = _run(spark, bars(spark, [(1, 1, 1, 1)] * 4), [ind.ema(12), ind.atr(7)])
    assert got["ema_12"].isna().all() and got["atr_7"].isna().all()


def _plain_sum(values):
    total = 0.0
    for v in values:
        total += v
    return total


def _sequential(pdf: pd.DataFrame) -> pd.DataFrame:
    """Straightforward per-row loops over one symbol, as the definitions read."""
    c, h, lo, o = (pdf[k].tolist() for k in ("close", "high", "low", "open"))
    n_rows = len(c)
    out = {}
    for n in jobs.EMA_LENGTHS:
        a = 2 / (n + 1)
        vals, prev = [], None
        for i in range(n_rows):
            if i < n - 1:
                vals.append(None)
            elif i == n - 1:
                prev = _plain_sum(c[: n]) / n
                vals.append(prev)
            else:
                prev = a * c[i] + (1 - a) * prev
                vals.append(prev)
        out[f"ema_{n}"] = vals
    tr = [None] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, n_rows)]
    for n in jobs.ATR_LENGTHS:
        vals, prev = [], None
        for i in range(n_rows):
            if i < n:
                vals.append(None)
            elif i == n:
                prev = _plain_sum(tr[1: n + 1]) / n
                vals.append(prev)
            else:
                prev = tr[i] / n + (1 - 1 / n) * prev
                vals.append(prev)
        out[f"atr_{n}"] = vals
    hc = [(h[i] + lo[i] + c[i] + o[i]) / 4 for i in range(n_rows)]
    ho = [(o[0] + c[0]) / 2]
    for i in range(1, n_rows):
        ho.append((ho[-1] + hc[i - 1]) / 2)
    out["ha_open"] = ho
    return pd.DataFrame(out)


@pytest.mark.parametrize("block", [262_144, 97])
def test_recurrences_match_sequential_loops(spark, sf001, block):
    series = rate_series(load(spark, sf001, "rates"))
    specs = [ind.ema(n) for n in jobs.EMA_LENGTHS] + [ind.atr(n) for n in jobs.ATR_LENGTHS] + [ind.heikin_ashi()]
    got = ind.add_indicators(series, specs, rows=block).orderBy("symbol", "ts").toPandas()
    for sym, part in got.groupby("symbol"):
        part = part.reset_index(drop=True)
        want = _sequential(part)
        for col in want.columns:
            for a, b in zip(part[col].tolist(), want[col].tolist()):
                if b is None or math.isnan(b):
                    assert a is None or math.isnan(a), (sym, col)
                else:
                    tol = 0.0 if block == 262_144 else 1e-12
                    assert abs(a - b) <= tol * max(1.0, abs(b)), (sym, col, a, b)


def test_input_order_does_not_matter(spark, sf001):
    rates = load(spark, sf001, "rates")
    base = ind.add_indicators(rate_series(rates), [ind.ema(21), ind.heikin_ashi()]).orderBy("symbol", "ts")
    shuffled = rates.orderBy(F.rand(7)).repartition(5)
    other = ind.add_indicators(rate_series(shuffled), [ind.ema(21), ind.heikin_ashi()]).orderBy("symbol", "ts")
    assert base.collect() == other.collect()
