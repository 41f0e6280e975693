"""Live model inputs for every new closed bar of a bar stream.

Per symbol the stream keeps a small state: the newest bar time, running EMA
and ATR values with their warm-up sums, the previous close and Heikin-Ashi
values, the previous indicator values, and the last 21 feature rows. Each
micro-batch sorts a symbol's new bars, drops those not newer than the state
(repeated exports), advances the recurrences in the same order and with the
same arithmetic as the batch indicators, and emits a row for every bar whose
21-row window is complete. The per-symbol scaler is joined to the stream
from a static table before grouping.
"""

from __future__ import annotations

import json
import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from barwise.sources.rates import positive_prices

STEPS = 21
EMA_LENGTHS = (12, 21)
ATR_LENGTHS = (7, 14)
TECH = ("atr_7", "atr_14", "ema_12", "ema_21")

OUTPUT_SCHEMA = "symbol string, ts timestamp, x1 array<array<double>>, x2 array<array<double>>"
STATE_SCHEMA = "state string"


def _new_state() -> dict:
    return {
        "last_us": None, "n": 0, "prev_close": None,
        "ema": {str(n): 0.0 for n in EMA_LENGTHS},
        "atr": {str(n): 0.0 for n in ATR_LENGTHS},
        "ha_open": None, "ha_close": None,
        "prev": {k: None for k in TECH},
        "window": [],
    }


def _log_ratio(v, p):
    if v is None or p is None or p == 0:
        return None
    q = v / p
    return math.log(q) if q > 0 else None


def _scale(x, lo, hi):
    if x is None or lo is None or hi is None:
        return None
    if hi == lo:
        return -1.0
    return -1.0 + (x - lo) / (hi - lo) * 2.0


def _advance(st: dict, o: float, h: float, lo: float, c: float, scaler: dict) -> tuple[list, list] | None:
    """Advance the state by one bar; return its (x1 row, x2 row)."""
    i = st["n"]
    pc = st["prev_close"]
    tr = None if i == 0 else max(h - lo, abs(h - pc), abs(lo - pc))
    values = {}
    for n in EMA_LENGTHS:
        a = 2.0 / (n + 1)
        y = st["ema"][str(n)]
        if i < n - 1:
            y = 1.0 * y + c
            values[f"ema_{n}"] = None
        elif i == n - 1:
            y = (1.0 * y + c) / float(n)
            values[f"ema_{n}"] = y
        else:
            y = (1.0 - a) * y + a * c
            values[f"ema_{n}"] = y
        st["ema"][str(n)] = y
    for n in ATR_LENGTHS:
        y = st["atr"][str(n)]
        t = 0.0 if tr is None else tr
        if i == 0:
            y = 0.0 * y + t
        elif i < n:
            y = 1.0 * y + t
        elif i == n:
            y = (1.0 * y + t) / float(n)
        else:
            y = (1.0 - 1.0 / n) * y + t / float(n)
        st["atr"][str(n)] = y
        values[f"atr_{n}"] = y if i >= n else None
    ha_close = (h + lo + c + o) / 4
    if i == 0:
        ha_open = 0.0 * 0.0 + (o + c) / 2
    else:
        ha_open = 0.5 * st["ha_open"] + st["ha_close"] / 2
    ha_high = max(h, o, c, ha_open)
    ha_low = min(lo, o, c, ha_open)
    bull = 1.0 if ha_low == ha_open else 0.0
    bear = 1.0 if ha_high == ha_open else 0.0
    neutral = 1.0 if (bull == 0.0 and bear == 0.0) else 0.0
    x1 = []
    for k in TECH:
        r = _log_ratio(values[k], st["prev"][k])
        x1.append(_scale(r, scaler.get(f"r_{k}_min"), scaler.get(f"r_{k}_max")))
    x2 = [ha_close, ha_open, ha_high, ha_low, bull, bear, neutral]
    st["prev"] = {k: values[k] for k in TECH}
    st["prev_close"] = c
    st["ha_open"], st["ha_close"] = ha_open, ha_close
    st["n"] = i + 1
    return x1, x2


def _features_for_symbol(key, batches: Iterator[pd.DataFrame], state, steps: int = STEPS):
    st = json.loads(state.get[0]) if state.exists else _new_state()
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf["us_"] = pd.to_datetime(pdf["ts"]).to_numpy().astype("datetime64[us]").astype("int64")
    pdf = pdf.sort_values("us_", kind="stable").drop_duplicates("us_", keep="first")
    if st["last_us"] is not None:
        pdf = pdf[pdf["us_"] > st["last_us"]]
    out_ts, out_x1, out_x2 = [], [], []
    for row in pdf.itertuples(index=False):
        scaler = {c: getattr(row, c) for c in pdf.columns if c.startswith("r_")}
        scaler = {k: (None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
                  for k, v in scaler.items()}
        x1, x2 = _advance(st, float(row.open), float(row.high), float(row.low), float(row.close), scaler)
        st["window"].append([x1, x2])
        st["window"] = st["window"][-steps:]
        st["last_us"] = int(row.us_)
        win = st["window"]
        if len(win) == steps and all(v is not None for r in win for v in r[0]):
            out_ts.append(row.ts)
            out_x1.append([r[0] for r in win])
            out_x2.append([r[1] for r in win])
    state.update((json.dumps(st),))
    if out_ts:
        yield pd.DataFrame({"symbol": [key[0]] * len(out_ts), "ts": out_ts, "x1": out_x1, "x2": out_x2})


def bar_feature_stream(rates: DataFrame, scaler: DataFrame, steps: int = STEPS) -> DataFrame:
    """Feature rows from a stream of rate exports and a static per-symbol scaler
    (columns ``r_{atr_7,atr_14,ema_12,ema_21}_{min,max}``); each row holds the
    last ``steps`` feature rows."""
    bars = rates.filter(positive_prices()).select(
        "symbol", F.timestamp_seconds("time").alias("ts"), "open", "high", "low", "close")
    with_scaler = bars.join(scaler, "symbol", "left")

    def per_symbol(key, batches, state):
        return _features_for_symbol(key, batches, state, steps)

    return with_scaler.groupBy("symbol").applyInPandasWithState(
        per_symbol, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_bar_features(spark: SparkSession, data_dir: str, scaler: DataFrame, out_dir: str,
                     max_files: int | None = None, available_now: bool = True, steps: int = STEPS):
    """Start (and with ``available_now`` finish) the live feature stream over the rates table."""
    from barwise.streaming.sources import batch_writer, read_stream

    rates = read_stream(spark, data_dir, "rates", max_files)
    q = (bar_feature_stream(rates, scaler, steps).writeStream.outputMode("append")
         .foreachBatch(batch_writer(f"{out_dir}/features"))
         .option("checkpointLocation", f"{out_dir}/_checkpoints/features"))
    if available_now:
        q = q.trigger(availableNow=True)
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query
