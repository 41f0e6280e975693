"""Streams over several files and micro-batches, stopped and restarted from
their checkpoints, against the batch jobs on the same rows."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwise.plans import ingest, labels
from barwise.sources.tables import load
from barwise.streaming.orders import compact_tickets, current_tickets, ticket_writer
from barwise.streaming.sources import read_batches
from barwise.streaming.ticks import run_clean_ticks, run_tick_bars
from barwise.sources.ticks import valid_asks

PARTS = 4


def _split(src_dir: str, name: str, dst: str, parts: int = PARTS) -> list[str]:
    """Write the table as ``parts`` files in storage order; return their paths."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        t = time.time() - 1000 + k
        os.utime(path, (t, t))
        paths.append(path)
    return paths


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="run-stream-")


def _restartable(src_dir, name, work, run, extra_tables=(), newest_first=False):
    """Stream half the files, stop, add the rest, restart from the checkpoint."""
    data = os.path.join(work, "data")
    os.makedirs(data)
    for t in extra_tables:
        os.symlink(f"{src_dir}/{t}.parquet", os.path.join(data, f"{t}.parquet"))
    staged = os.path.join(work, "all")
    files = _split(src_dir, name, staged)[::-1 if newest_first else 1]
    folder = os.path.join(data, f"{name}.parquet")
    os.makedirs(folder)
    out = os.path.join(work, "out")
    for k, f in enumerate(files):
        os.link(f, os.path.join(folder, os.path.basename(f)))
        if k == PARTS // 2 - 1 or k == PARTS - 1:
            run(data, out)
    return data, out


@pytest.mark.parametrize("newest_first", [False, True])
def test_clean_ticks_stream_equals_batch(spark, sf0001, work, newest_first):
    """Also when files come in the wrong order, hours behind the newest tick."""
    data, out = _restartable(sf0001, "ticks", work, lambda d, o: run_clean_ticks(spark, d, o, max_files=1), newest_first=newest_first)
    got = read_batches(spark, f"{out}/ticks").drop("day")
    want = ingest.ingest_ticks(spark, sf0001, out_dir=os.path.join(work, "batch"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


@pytest.mark.parametrize("every, lateness, seconds", [("15 minutes", "10 minutes", 900), ("1 hour", "1 hour", 3600)])
def test_tick_bars_stream_emits_closed_bars_once(spark, sf0001, work, every, lateness, seconds):
    data, out = _restartable(sf0001, "ticks", work, lambda d, o: run_tick_bars(spark, d, o, max_files=1, every=every, lateness=lateness))
    got = read_batches(spark, f"{out}/bars").collect()
    keys = [(r.symbol, r.ts) for r in got]
    assert len(keys) == len(set(keys)), "a bar was emitted twice"
    want = {(r.symbol, r.ts): tuple(r) for r in labels.resample_ticks(spark, sf0001, seconds).collect()}
    same = sum(1 for r in got if want.get((r.symbol, r.ts)) == tuple(r))
    # bars holding late ticks may differ; everything else must be identical
    assert same >= 0.95 * len(got) and len(got) >= 0.9 * len(want)


def test_replayed_and_merged_ticket_batches_change_nothing(spark, sf001, work):
    table = os.path.join(work, "tickets")
    scores = load(spark, sf001, "model_scores")
    first, second = scores.filter(F.col("scored_at") < "2025-12-01"), scores.filter(F.col("scored_at") >= "2025-12-01")
    write = ticket_writer(table, lambda: valid_asks(load(spark, sf001, "ticks")))

    def tickets():
        return sorted(map(tuple, current_tickets(spark, table).collect()))

    assert current_tickets(spark, table) is None
    write(first, 0)
    compact_tickets(spark, table)
    write(second, 1)
    before = tickets()
    write(second, 1)  # replay after a failure
    assert tickets() == before
    for _ in range(2):
        compact_tickets(spark, table)
        assert tickets() == before


def test_tickets_use_quotes_that_arrive_while_the_stream_runs(spark, work):
    quotes, table = os.path.join(work, "quotes"), os.path.join(work, "tickets")

    def quote(symbol, ts, tick_id, ask):
        spark.createDataFrame([(symbol, ts, tick_id, ask)], "symbol string, ts string, tick_id long, ask double").withColumn(
            "ts", F.to_timestamp("ts")).write.mode("append").parquet(quotes)

    def scores(symbol, ts, p_buy):
        return spark.createDataFrame([(symbol, ts, "m", [p_buy, 0.0, 1 - p_buy], ts)],
                                     "symbol string, ts string, model string, probs array<double>, scored_at string").withColumns(
            {"ts": F.to_timestamp("ts"), "scored_at": F.to_timestamp("scored_at")})

    write = ticket_writer(table, lambda: spark.read.parquet(quotes))
    quote("A", "2025-03-03 10:00:00", 1, 1.5)
    quote("B", "2025-01-03 10:00:00", 2, 2.5)  # the only one for weeks
    write(scores("A", "2025-03-03 10:00:00", 0.95).union(scores("B", "2025-03-03 10:00:00", 0.95)), 0)
    quote("A", "2025-03-03 10:20:00", 3, 1.6)
    write(scores("A", "2025-03-03 10:15:00", 0.95), 1)
    write(scores("A", "2025-03-03 10:30:00", 0.95).limit(0), 2)
    got = {(r.symbol, r.ts.minute): r.price for r in current_tickets(spark, table).collect()}
    assert got == {("A", 0): 1.5, ("B", 0): 2.5, ("A", 15): 1.6}


def test_tick_bars_stream_exact_under_watermark(spark, sf0001, work):
    """With one file per micro-batch, a tick is late when it is older than the
    watermark left by the previous batches (latest ts minus 10 minutes). Bars
    holding a late tick may differ or be missing; every other bar that has
    closed before the final watermark must be emitted once, exactly."""
    import pandas as pd

    data, out = _restartable(sf0001, "ticks", work, lambda d, o: run_tick_bars(spark, d, o, max_files=1))
    parts = sorted(os.listdir(os.path.join(work, "all", "ticks.parquet")))
    frames = [pq.read_table(os.path.join(work, "all", "ticks.parquet", p)).to_pandas() for p in parts]
    lateness = pd.Timedelta(minutes=10)
    valid, late, wm, max_ts = [], [], None, None
    for f in frames:
        f = f[f.bid.notna() & f.ask.notna() & (f.bid > 0) & (f.ask > 0) & (f.bid <= f.ask)]
        if wm is not None:
            late.append(f[f.ts <= wm])
        valid.append(f)
        if len(f):
            max_ts = f.ts.max() if max_ts is None else max(max_ts, f.ts.max())
            wm = max_ts - lateness
    ticks = pd.concat(valid).drop_duplicates(["tick_id", "ts"])

    def key(sym, bucket):
        b = bucket.tz_convert("UTC").tz_localize(None) if bucket.tzinfo else bucket
        return sym, b.to_pydatetime()

    late_ticks = pd.concat(late) if late else ticks.iloc[:0]
    open_keys = {key(s_, b) for s_, b in zip(late_ticks.symbol, late_ticks.ts.dt.floor("15min"))}
    ticks["bucket"] = ticks.ts.dt.floor("15min")
    ticks = ticks.sort_values(["ts", "tick_id"])
    g = ticks.groupby(["symbol", "bucket"])
    want = pd.DataFrame({"open": g.bid.first(), "high": g.bid.max(), "low": g.bid.min(),
                         "close": g.bid.last(), "ticks": g.bid.size()}).reset_index()
    want = want[want.bucket + pd.Timedelta(minutes=15) <= wm]
    want_rows = {key(r.symbol, r.bucket): (float(r.open), float(r.high), float(r.low), float(r.close), int(r.ticks))
                 for r in want.itertuples(index=False)}
    got_rows = read_batches(spark, f"{out}/bars").collect()
    got = {(r.symbol, r.ts): (r.open, r.high, r.low, r.close, r.ticks) for r in got_rows}
    assert len(got) == len(got_rows), "a bar was emitted twice"
    strict = {k for k in want_rows if k not in open_keys}
    assert strict and strict <= set(got)
    assert all(got[k] == want_rows[k] for k in strict)
    assert set(got) - set(want_rows) <= open_keys
