"""Label rules on hand-worked paths: entry close 100, horizon 3, integer prices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import labels as L
from barwise.operators.barriers import first_touch_labels

FUTURES = {
    "A": [(116, 95), (105, 89), (104, 96)],
    "B": [(116, 95), (110, 96), (112, 97)],
    "C": [(105, 95), (110, 96), (116, 105)],
    "D": [(105, 95), (100, 84), (90, 80)],
    "E": [(115, 95), (115, 95), (115, 95)],
    "F": [(116, 89), (105, 95), (105, 95)],
    "G": [(116, 89), (117, 100), (118, 101)],
    "H": [(110, 84), (105, 95), (105, 95)],
    "I": [(105, 99), (101, 95), (101, 99)],
}
# case: (full horizon, first touch, last touch, signal long, signal short)
EXPECTED = {
    "A": (2, 0, 2, 0, 2), "B": (0, 0, 2, 0, 2), "C": (0, 0, 0, 0, 2), "D": (1, 1, 1, 2, 1),
    "E": (2, 2, 2, 2, 2), "F": (2, 2, 2, 0, 2), "G": (2, 2, 2, 0, 2), "H": (2, 2, 2, 2, 2),
    "I": (0, 0, 2, 0, 1),
}


@pytest.fixture(scope="module")
def paths(spark):
    rows = [(k, 100.0, [(float(h), float(lo)) for h, lo in v]) for k, v in FUTURES.items()]
    return spark.createDataFrame(rows, "case string, close double, future array<struct<high:double,low:double>>")


def _labels(paths, case):
    sl, tp = (9.0, 4.0) if case == "I" else (10.0, 15.0)
    c, fut = F.col("close"), F.col("future")
    row = paths.filter(F.col("case") == case).select(
        L.label_full_horizon(c, fut, sl, tp).alias("l1"),
        L.label_first_touch(c, fut, sl, tp, 3).alias("l2"),
        L.label_last_touch(c, fut, sl, tp, 3).alias("l3"),
        L.signal_trade_outcome(F.lit("long"), c, fut, F.lit(sl), F.lit(tp), 4).alias("long"),
        L.signal_trade_outcome(F.lit("short"), c, fut, F.lit(sl), F.lit(tp), 4).alias("short"),
        L.label_full_horizon(c, fut, sl, tp, prefer="sell").alias("l1_sell_first"),
    ).first()
    return row


@pytest.mark.parametrize("case", sorted(FUTURES))
def test_label_cases(paths, case):
    row = _labels(paths, case)
    assert (row.l1, row.l2, row.l3, row.long, row.short) == EXPECTED[case]


def test_sell_first_breaks_both_sides_win(paths):
    assert _labels(paths, "I").l1_sell_first == 1


def test_same_bar_tie_rule(spark):
    # target and stop on the same bar: a tie wins for longs, loses for shorts,
    # and loses for both with same_bar="stop"
    df = spark.createDataFrame([(100.0, [(116.0, 84.0)])], "close double, future array<struct<high:double,low:double>>")
    c, fut = F.col("close"), F.col("future")
    r = df.select(
        L.signal_trade_outcome(F.lit("long"), c, fut, F.lit(16.0), F.lit(15.0), 2).alias("a"),
        L.signal_trade_outcome(F.lit("short"), c, fut, F.lit(16.0), F.lit(15.0), 2).alias("b"),
        L.signal_trade_outcome(F.lit("long"), c, fut, F.lit(16.0), F.lit(15.0), 2, same_bar="stop").alias("c"),
    ).first()
    assert (r.a, r.b, r.c) == (0, 2, 2)


@pytest.mark.parametrize("case", sorted(FUTURES))
def test_capped_horizon_equals_sliced_path(paths, case):
    sl, tp = (9.0, 4.0) if case == "I" else (10.0, 15.0)
    c, fut = F.col("close"), F.col("future")
    # append bars that would hit everything, beyond a 3-bar horizon
    longer = F.concat(fut, F.array(F.struct(F.lit(500.0).alias("high"), F.lit(1.0).alias("low"))))
    row = paths.filter(F.col("case") == case).select(
        L.label_first_touch(c, fut, sl, tp, 3).alias("a"),
        L.label_first_touch(c, longer, sl, tp, 3).alias("b"),
    ).first()
    assert row.a == row.b


@pytest.mark.parametrize(("h", "block"), [(3, 262_144), (3, 7), (700, 262_144), (700, 64)])
def test_labels_of_many_settings_equal_those_by_path(spark, h, block):
    """Whole prices hit levels exactly; the long horizon reaches over many blocks."""
    rng = np.random.default_rng(h)
    rows = [(s, n, 1000, float(c + rng.integers(0, 4)), float(c - rng.integers(0, 4)), float(c))
            for s in "AB" for n, c in enumerate(100 + rng.integers(-2, 3, 1000).cumsum())]
    series = spark.createDataFrame(rows, "symbol string, i int, n_bars long, high double, low double, close double")
    settings = [(2.0, 3.0, h), (3.0, 3.0, h), (2.0, 5.0, max(1, h // 2)), (9.0, 40.0, h)]
    got = {(r.symbol, r.i): r.labels for r in first_touch_labels(series, settings, rows=block).collect()}
    assert len(got) == len(rows)
    by_symbol = {s: [r for r in rows if r[0] == s] for s in "AB"}
    for symbol, own in by_symbol.items():
        high, low, close = (np.array([r[k] for r in own]) for k in (3, 4, 5))
        for i in range(0, 1000, 1 if h == 3 else 37):
            want = []
            for sl, tp, ahead in settings:
                up, down, c = high[i + 1:i + 1 + ahead], low[i + 1:i + 1 + ahead], close[i]
                first = lambda hit: int(hit.argmax()) if hit.any() else ahead
                buy, buy_stop, sell, sell_stop = first(up > c + tp), first(down <= c - sl), first(down < c - tp), first(up >= c + sl)
                label = L.SELL if sell < sell_stop and sell <= buy else L.BUY if buy < buy_stop else L.HOLD
                want.append(label if i + ahead < 1000 else None)
            assert got[symbol, i] == want, (symbol, i)
