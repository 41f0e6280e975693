"""Edge cases: empty input, one bar, short series, time gaps, missing
classes, and repeated or out-of-order bars on a stream."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators import labels as L
from barwise.operators.series import with_positions
from tests.bars import BAR_SCHEMA, bars

T0 = datetime(2025, 1, 10, 20, 0)  # a Friday evening


def test_empty_input(spark):
    empty = spark.createDataFrame([], BAR_SCHEMA)
    series = with_positions(empty)
    assert ind.add_indicators(series, [ind.ema(3), ind.heikin_ashi(), ind.bollinger(3)]).count() == 0
    rule = {"l": lambda c, f: L.label_first_touch(c, f, 0.001, 0.0015, 3)}
    assert L.label_anchors(series, 3, rule).count() == 0


def test_one_bar_and_short_series(spark):
    one = ind.add_indicators(with_positions(bars(spark, [(1, 2, 0.5, 1.5)])),
                             [ind.ema(3), ind.atr(2), ind.log_return_of("close"), ind.heikin_ashi()]).first()
    assert one.ema_3 is None and one.atr_2 is None and one.log_close is None
    assert one.ha_open == 1.25
    rule = {"l": lambda c, f: L.label_first_touch(c, f, 0.001, 0.0015, 3)}
    assert L.label_anchors(with_positions(bars(spark, [(1, 1, 1, 1)] * 3)), 3, rule).count() == 0


def test_weekend_gap_counts_rows_not_time(spark):
    # Friday 20:00 and 20:15, then Sunday 21:00: the return crosses the gap
    df = spark.createDataFrame([
        ("S", T0, 1.0, 1.0, 1.0, 1.0), ("S", T0 + timedelta(minutes=15), 1.0, 1.0, 1.0, 2.0),
        ("S", T0 + timedelta(hours=49), 4.0, 4.0, 4.0, 4.0)], BAR_SCHEMA)
    got = ind.add_indicators(with_positions(df), [ind.log_return_of("close")]).orderBy("ts").collect()
    assert [r.i for r in got] == [0, 1, 2]
    assert abs(got[2].log_close - 0.6931471805599453) < 1e-15


def test_interleaved_symbols_do_not_mix(spark):
    a = [("A", T0 + timedelta(minutes=15 * k), 1.0, 1.0, 1.0, float(k + 1)) for k in range(5)]
    b = [("B", T0 + timedelta(minutes=15 * k + 5), 9.0, 9.0, 9.0, 9.0) for k in range(5)]
    df = spark.createDataFrame(a + b, BAR_SCHEMA).orderBy(F.rand(3))
    got = ind.add_indicators(with_positions(df), [ind.ema(2)]).filter("symbol = 'B'").collect()
    assert {r.ema_2 for r in got if r.i >= 1} == {9.0}


def test_stream_drops_repeated_and_older_bars(spark):
    import pandas as pd

    from barwise.streaming.features import _features_for_symbol

    class State:
        def __init__(self):
            self.exists, self.value = False, None

        @property
        def get(self):
            return self.value

        def update(self, v):
            self.exists, self.value = True, v

    def batch(minutes):
        return pd.DataFrame({
            "ts": [pd.Timestamp(T0) + pd.Timedelta(minutes=m) for m in minutes],
            "open": 1.0, "high": 1.1, "low": 0.9, "close": [1.0 + m / 1000 for m in minutes],
        })

    state = State()
    list(_features_for_symbol(("S",), iter([batch([0, 15, 15, 30])]), state, steps=2))
    first = state.value
    # a repeated export and an older bar change nothing
    list(_features_for_symbol(("S",), iter([batch([15, 30])]), state, steps=2))
    assert state.value == first
    out = list(_features_for_symbol(("S",), iter([batch([45])]), state, steps=2))
    assert state.value != first and all(len(o) <= 1 for o in out)
