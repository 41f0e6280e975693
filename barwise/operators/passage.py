"""First passage: when does a price first reach one of two levels, however long it takes?

Quotes are summed up in time buckets by their lowest and highest prices. For
each trade, the first bucket in which a level can be reached is found in a table
of extremes over 1, 2, 4, ... buckets, searched by halving. Only that bucket
and the one of the entry are then read quote by quote.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BUCKET_SECONDS = 900
# Trades of one symbol that are searched together; a busy symbol's are split.
TRADES_AT_ONCE = 500_000


class RangeExtremes:
    """Lowest and highest values of a series over all stretches of 1, 2, 4, ... entries.

    Searches that look ``reach`` entries ahead at most need no longer stretches;
    beyond it, they may stop anywhere.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, reach: int | None = None):
        self.low, self.high = [low], [high]
        longest = min(len(low), reach or len(low))
        while (step := 1 << (len(self.low) - 1)) * 2 <= longest:
            self.low.append(np.minimum(self.low[-1][:-step], self.low[-1][step:]))
            self.high.append(np.maximum(self.high[-1][:-step], self.high[-1][step:]))

    def first_reaching(self, start: np.ndarray, down: np.ndarray, up: np.ndarray) -> np.ndarray:
        """For each search, the first entry from ``start`` on that is ``down`` or lower, or ``up`` or higher; the length if none is."""
        at = start.copy()
        for k in reversed(range(len(self.low))):
            fits = np.flatnonzero(at + (1 << k) <= len(self.low[0]))
            own = at[fits]
            quiet = fits[(self.low[k][own] > down[fits]) & (self.high[k][own] < up[fits])]
            at[quiet] += 1 << k
        return at


def bucket_of(ts: str, seconds: int = BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000))


def _later_buckets(trades: pa.Table, buckets: pa.Table) -> pa.Table:
    """Add ``later``: the first bucket after the entry's in which the trade ends; null if it stays open."""
    buckets = buckets.sort_by("bucket")
    column = lambda table, name: table[name].to_numpy()
    number, entry, later = column(buckets, "bucket"), column(trades, "bucket"), np.full(len(trades), -1)
    for side, price, past in (("buy", "bid", 1), ("sell", "ask", -1)):
        own = np.flatnonzero(column(trades, "side") == side)
        extremes = RangeExtremes(column(buckets, f"low_{price}"), column(buckets, f"high_{price}"))
        stop, target = column(trades, "sl")[own], np.nextafter(column(trades, "tp")[own], past * np.inf)  # targets have to be passed
        at = extremes.first_reaching(np.searchsorted(number, entry[own], "right"), *((stop, target) if past > 0 else (target, stop)))
        later[own] = np.append(number, -1)[at]
    return trades.append_column("later", pa.array(later, mask=later < 0))


def trade_exits(trades: DataFrame, quotes: DataFrame, entry: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``exit``: ts, tick_id and price of the first quote after ``entry`` that ends the trade, and whether it ``won``.

    ``trades`` has symbol, side ('buy' or 'sell'), sl and tp beside ``entry`` and
    any other columns; repeated rows count once. ``quotes`` has symbol, ts,
    tick_id, bid and ask. A buy closes at the bid: lost at the stop or below,
    won above the target. A sell closes at the ask: lost at the stop or above,
    won below the target. ``exit`` is null for a trade that is still open, has
    another side, or lacks a level.
    """
    trades = trades.withColumn("trade", F.struct(*trades.columns))
    quotes = quotes.select("symbol", "ts", "tick_id", "bid", "ask", bucket_of("ts", bucket_seconds).alias("bucket"))
    buckets = quotes.groupBy("symbol", "bucket").agg(
        F.min("bid").alias("low_bid"), F.max("bid").alias("high_bid"), F.min("ask").alias("low_ask"), F.max("ask").alias("high_ask"))
    complete = F.col("side").isNotNull() & F.col("side").isin("buy", "sell") & ~F.isnan("sl") & ~F.isnan("tp")
    for name in ("symbol", entry, "sl", "tp"):
        complete = complete & F.col(name).isNotNull()
    usable = trades.filter(complete).select("symbol", bucket_of(entry, bucket_seconds).alias("bucket"), F.col("side"), F.col("sl"), F.col("tp"), F.col(entry).alias("entry"), "trade")

    # A symbol has one row for each bucket of time, whatever it trades; each part of its trades gets a copy of them.
    parts = usable.groupBy("symbol").agg(F.ceil(F.count("*") / TRADES_AT_ONCE).cast("int").alias("parts"))
    dealt = usable.join(parts, "symbol").withColumn("part", F.pmod(F.xxhash64("trade"), F.col("parts")).cast("int")).drop("parts")
    copies = buckets.join(parts, "symbol").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    copies = copies.toDF(*copies.columns)
    schema = StructType([*dealt.schema.fields, StructField("later", LongType())])
    found = dealt.groupBy("symbol", "part").cogroup(copies.groupBy("symbol", "part")).applyInArrow(_later_buckets, schema)

    # The entry's own bucket may hold the end too, but only its quotes after the entry count.
    opened = found.withColumn("bucket", F.explode(F.array_compact(F.array("bucket", "later")))).alias("t")
    q = quotes.alias("q")
    buy = F.col("t.side") == "buy"
    price = F.when(buy, F.col("q.bid")).otherwise(F.col("q.ask"))
    lost = F.when(buy, price <= F.col("t.sl")).otherwise(price >= F.col("t.sl"))
    won = F.when(buy, price > F.col("t.tp")).otherwise(price < F.col("t.tp"))
    same = (F.col("t.symbol") == F.col("q.symbol")) & (F.col("t.bucket") == F.col("q.bucket"))
    end = F.struct("q.ts", "q.tick_id", price.alias("price"), (~lost).alias("won"))
    ended = (opened.join(q, same & (F.col("q.ts") > F.col("t.entry")) & (lost | won), "left")
             .groupBy("trade").agg(F.min(F.when(F.col("q.ts").isNotNull(), end)).alias("exit")))
    rest = trades.filter(~complete).select("trade").distinct().withColumn("exit", F.lit(None).cast(ended.schema["exit"].dataType))
    return ended.unionByName(rest).select("trade.*", "exit")
