"""Hand-worked cases for signals, scaling, metrics, decisions, orders and text."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barwise.functions.columns import argmax_class, in_session, one_hot
from barwise.functions.text import price_lines
from barwise.operators import signals as S
from barwise.operators.splits import seeded_positions

T0 = datetime(2025, 1, 6)


def test_debounce_keeps_greedy_positions(spark):
    rows = [("S", T0 + timedelta(minutes=15 * i), 10, "long", i) for i in (10, 12, 13, 14, 17, 18)]
    rows += [("S", T0 + timedelta(minutes=15 * i), 10, "short", i) for i in (12, 13)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, band int, side string, i int")
    kept = S.debounce(df, 3).collect()
    got = sorted((r.side, r.i) for r in kept)
    assert got == [("long", 10), ("long", 14), ("long", 18), ("short", 12)]


def test_adaptive_stop_is_not_a_clamp(spark):
    df = spark.createDataFrame([(d,) for d in (0.0003, 0.0005, 0.0014, 0.0015)], "d double")
    stop = S.adaptive_stop(F.lit("long"), F.col("d"), F.lit(0.0), F.col("d"))
    got = [r[0] for r in df.select(stop).collect()]
    assert got[0] == 0.0005 and got[1] == 0.0005 and got[3] == 0.0010
    assert abs(got[2] - 0.0014) < 1e-12


def test_session_bounds_exclude_both_ends(spark):
    times = ["06:00", "06:15", "20:45", "21:00"]
    df = spark.createDataFrame([(datetime.fromisoformat(f"2025-01-06T{t}:00"),) for t in times], "ts timestamp")
    kept = [r.ts.strftime("%H:%M") for r in df.filter(in_session("ts")).orderBy("ts").collect()]
    assert kept == ["06:15", "20:45"]


def test_one_hot_and_argmax(spark):
    df = spark.createDataFrame([(0, [0.45, 0.45, 0.10]), (2, [0.1, 0.2, 0.7])], "label int, p array<double>")
    got = df.select(one_hot("label").alias("o"), argmax_class("p").alias("a")).collect()
    assert got[0].o == [1.0, 0.0, 0.0] and got[1].o == [0.0, 0.0, 1.0]
    assert [r.a for r in got] == [0, 2]


@pytest.fixture
def predictions(spark):
    labels, preds = [0, 1, 2, 0, 1, 1], [1, 0, 2, 1, 1, 0]
    rows = [("m", "S", T0 + timedelta(minutes=15 * k), lab, prd,
             0.9 if prd == 0 else 0.05, 0.9 if prd == 1 else 0.05, 0.9 if prd == 2 else 0.05)
            for k, (lab, prd) in enumerate(zip(labels, preds))]
    return spark.createDataFrame(
        rows, "model string, symbol string, ts timestamp, label int, pred int, p_buy double, p_sell double, p_hold double")


def test_price_lines(spark):
    # made-up confirmation text for the test
    text = "Position #1\r\n1.08500\nabc\n  1.08520  \n1,0850\n1.08.5\n+1.5\n1.5d\n１.２５\n1 .5\n2e-3"
    df = spark.createDataFrame([(text,), (None,)], "text string")
    got = [r[0] for r in df.select(price_lines(F.col("text"))).collect()]
    assert got[0] == [1.085, 1.0852, 1.5, 1.25, 0.002]
    assert got[1] == []


def test_seeded_positions_are_a_stable_permutation(spark):
    df = spark.createDataFrame([("S", T0 + timedelta(minutes=k)) for k in range(500)], "symbol string, ts timestamp")
    a = {(r.symbol, r.ts): r.pos for r in seeded_positions(df, 7, ["symbol", "ts"], bucket_bits=3).collect()}
    b = {(r.symbol, r.ts): r.pos for r in seeded_positions(df.repartition(7).orderBy(F.rand()), 7, ["symbol", "ts"],
                                                           bucket_bits=3).collect()}
    c = {(r.symbol, r.ts): r.pos for r in seeded_positions(df, 8, ["symbol", "ts"], bucket_bits=3).collect()}
    assert sorted(a.values()) == list(range(500)) and a == b and a != c


def test_frames_helpers(spark):
    from barwise.operators.frames import align_features, backfill_first, select_anchors, union_samples
    from barwise.operators.series import with_positions

    rows = [("S", T0 + timedelta(minutes=15 * k), float(k)) for k in range(5)]
    df = with_positions(spark.createDataFrame(rows, "symbol string, ts timestamp, r double"))
    df = df.withColumn("r", F.when(F.col("i") == 0, None).otherwise(F.col("r")))
    got = [r.r for r in backfill_first(df, ["r"], rows=2).orderBy("ts").collect()]
    assert got == [1.0, 1.0, 2.0, 3.0, 4.0]
    anchors = df.filter(F.col("i").isin(1, 3)).select("symbol", "ts")
    assert select_anchors(df, anchors).count() == 2
    assert align_features(df.select("symbol", "ts", "r"), df.select("symbol", "ts", "i")).count() == 5
    assert union_samples(anchors, anchors).count() == 4


def test_entry_bar_in_horizon(spark):
    from barwise.operators import labels as L
    from barwise.operators.series import with_positions

    # entry bar's own low touches the stop; only the entry-inclusive path sees it
    rows = [("S", T0 + timedelta(minutes=15 * k), *map(float, p)) for k, p in enumerate(
        [(100, 101, 89, 100), (100, 116, 99, 101), (101, 102, 99, 100)])]
    df = with_positions(spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double"))
    rule = {"l": lambda c, f: L.label_full_horizon(c, f, 10.0, 15.0)}
    plain = L.label_anchors(df, 2, rule).filter("i = 0").first().l
    entry = L.label_anchors(df, 2, rule, include_entry=True).filter("i = 0").first().l
    assert (plain, entry) == (0, 2)


def test_split_with_gap(spark):
    from barwise.operators.series import with_positions
    from barwise.operators.splits import chronological_split

    df = with_positions(spark.createDataFrame(
        [("S", T0 + timedelta(minutes=15 * k)) for k in range(20)], "symbol string, ts timestamp"))
    got = [r.split for r in chronological_split(df, gap=2).orderBy("ts").collect()]
    # T = 16, validation from floor(0.9 * 16) = 14, 2 gap rows, round(0.6 * 4) = 2 evaluation rows
    assert got == ["train"] * 14 + ["validation"] * 2 + ["gap"] * 2 + ["holdout"] * 2
