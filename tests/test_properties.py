"""Properties on generated bar series: labels equal brute force, and no result
depends on block size, input order or other symbols."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators import labels as L
from barwise.operators.series import with_positions

T0 = datetime(2025, 3, 3)
SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double"


@st.composite
def series(draw):
    """Bars on a 0.0001 price grid with random gaps in time; some flat bars."""
    n = draw(st.integers(min_value=1, max_value=60))
    rows, t, price = [], T0, 11000
    for _ in range(n):
        t += timedelta(minutes=15 * draw(st.integers(min_value=1, max_value=200)))
        price += draw(st.integers(min_value=-15, max_value=15))
        o = price + draw(st.integers(min_value=-5, max_value=5))
        c = price + draw(st.integers(min_value=-5, max_value=5))
        flat = draw(st.booleans()) and draw(st.booleans())
        hi = max(o, c) + (0 if flat else draw(st.integers(min_value=0, max_value=12)))
        lo = min(o, c) - (0 if flat else draw(st.integers(min_value=0, max_value=12)))
        rows.append((t, o / 10000, hi / 10000, lo / 10000, c / 10000))
    return rows


def _brute_first_touch(rows, sl, tp, h):
    out = {}
    for i in range(len(rows) - h):
        c = rows[i][4]

        def first(pred):
            for k in range(1, h + 1):
                if pred(rows[i + k]):
                    return k
            return h + 1

        bt = first(lambda r: r[2] > c + tp)
        bs = first(lambda r: r[3] <= c - sl)
        st_ = first(lambda r: r[3] < c - tp)
        ss = first(lambda r: r[2] >= c + sl)
        out[rows[i][0]] = 1 if (st_ < ss and st_ <= bt) else (0 if bt < bs else 2)
    return out


FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(a=series(), b=series(), block=st.integers(min_value=1, max_value=9))
def test_labels_match_brute_force_in_any_blocks(spark, a, b, block):
    rows = [("A", *r) for r in a] + [("B", *r) for r in b]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    rule = {"label": lambda c, f: L.label_first_touch(c, f, 0.0010, 0.0015, 4)}
    got = L.label_anchors(with_positions(df), 4, rule, rows=block).collect()
    got_a = {r.ts: r.label for r in got if r.symbol == "A"}
    assert got_a == _brute_first_touch(a, 0.0010, 0.0015, 4)
    got_b = {r.ts: r.label for r in got if r.symbol == "B"}
    assert got_b == _brute_first_touch(b, 0.0010, 0.0015, 4)


@FAST
@given(a=series(), block=st.integers(min_value=1, max_value=7))
def test_indicators_do_not_depend_on_blocks_or_order(spark, a, block):
    df = spark.createDataFrame([("A", *r) for r in a], SCHEMA)
    specs = [ind.ema(3), ind.atr(2), ind.heikin_ashi(), ind.bollinger(3, 2.0), ind.log_return_backfilled("close")]
    base = ind.add_indicators(with_positions(df), specs).orderBy("ts").collect()
    other = ind.add_indicators(with_positions(df.orderBy(F.rand()).repartition(4)), specs, rows=block)
    other = other.orderBy("ts").collect()
    assert len(base) == len(other)
    for x, y in zip(base, other):
        for k in x.asDict():
            u, v = x[k], y[k]
            if isinstance(u, float) and v is not None:
                assert abs(u - v) <= 1e-12 * max(1.0, abs(u)), (k, u, v)
            else:
                assert u == v, (k, u, v)


@FAST
@given(pos=st.lists(st.integers(min_value=0, max_value=200), min_size=1, max_size=40, unique=True),
       block=st.integers(min_value=1, max_value=50))
def test_debounce_matches_greedy_loop(spark, pos, block):
    from barwise.operators.signals import debounce

    rows = [("S", T0 + timedelta(minutes=15 * p), 10, "long", p) for p in pos]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, band int, side string, i int")
    got = sorted(r.i for r in debounce(df, 3, rows=block).collect())
    want, last = [], None
    for p in sorted(pos):
        if last is None or p - last > 3:
            want.append(p)
            last = p
    assert got == want
