"""Scores to order tickets on a stream.

Each micro-batch of score rows is reduced to the latest scoring per
(symbol, ts, model), decided (buy / sell / none), priced from the latest
valid ask at the bar's close among the quotes that are there by then, and
written to a folder of its own. The current tickets are the latest scoring of
each key over all folders. Folders are named by batch id, so replaying a batch
after a failure only writes its own rows again. ``compact_tickets`` merges the
batches so far, so that readers of a long-running stream open few folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.asof import asof_quotes
from barwise.operators.orders import decide, ticket_levels
from barwise.sources.scores import KEY, latest_scores
from barwise.sources.versions import finished_versions
from barwise.streaming.sources import read_stream

STATE_COLUMNS = ("symbol", "ts", "model", "scored_at", "side", "price", "sl", "tp", "volume")
BAR_SECONDS = 900
# Days before a batch's first decision in which quotes are looked for first; older ones are only read where none is found.
NEAR_DAYS = 4


def bar_close(ts: str = "ts"):
    """Decision time of a 15-minute bar: its start plus 15 minutes."""
    return F.col(ts) + F.make_dt_interval(secs=F.lit(BAR_SECONDS))


def _latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest decision of each key over the merged batches and those since."""
    batches, merged = finished_versions(spark, table), finished_versions(spark, f"{table}_merged")
    if not batches:
        return None
    rows = spark.read.parquet(table).filter(F.col("v").between(merged[-1] + 1 if merged else 0, batches[-1])).select(*STATE_COLUMNS)
    if merged:
        rows = rows.unionByName(spark.read.parquet(f"{table}_merged/v={merged[-1]}"))
    payload = [c for c in STATE_COLUMNS if c not in KEY]
    return rows.groupBy(*KEY).agg(F.max_by(F.struct(*payload), "scored_at").alias("_s")).select(*KEY, *[f"_s.{c}" for c in payload])


def current_tickets(spark: SparkSession, table: str) -> DataFrame | None:
    """Tickets after the newest complete batch (keys decided 'none' removed), or None before the first."""
    latest = _latest(spark, table)
    return latest if latest is None else latest.filter(F.col("side").isin("buy", "sell") & F.col("price").isNotNull())


def compact_tickets(spark: SparkSession, table: str) -> None:
    """Merge all complete batches into one folder beside the table, from which readers then start."""
    batches = finished_versions(spark, table)
    if batches and finished_versions(spark, f"{table}_merged")[-1:] != batches[-1:]:
        _latest(spark, table).select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{table}_merged/v={batches[-1]}")


def latest_asks(events: DataFrame, quotes: DataFrame, event_time: str) -> DataFrame:
    """Add the latest ``ask`` at or before each event's time, reading only the quotes around the events where these suffice."""
    at = F.unix_micros(event_time)
    first, last = events.agg(F.min(at), F.max(at)).first()
    if first is None:
        return events.withColumn("ask", F.lit(None).cast("double"))
    since = F.timestamp_micros(F.lit(first - NEAR_DAYS * 86_400_000_000))
    near = quotes.filter(F.col("ts").between(since, F.timestamp_micros(F.lit(last))))
    priced = asof_quotes(events, near, event_time).drop("quote_ts")
    unpriced = priced.filter(F.col("ask").isNull()).select("symbol").distinct()
    if unpriced.isEmpty():
        return priced
    # No quote since then: the last one before is the latest for all of the symbol's events without any.
    older = quotes.filter(F.col("ts") < since).join(unpriced, "symbol", "left_semi").groupBy("symbol").agg(
        F.max_by("ask", F.struct("ts", "tick_id")).alias("_older"))
    return priced.join(older, "symbol", "left").withColumn("ask", F.coalesce("ask", "_older")).drop("_older")


def price_decisions(batch: DataFrame, quotes: DataFrame, volume: float = 0.6) -> DataFrame:
    """Latest scoring per key in ``batch`` with its decision and, for trades, priced levels."""
    latest = latest_scores(batch)
    decided = latest.select(*KEY, "scored_at", decide(F.try_element_at("probs", F.lit(1)), F.try_element_at("probs", F.lit(2))).alias("side"))
    priced = latest_asks(decided.withColumn("_decide_at", bar_close("ts")), quotes, "_decide_at")
    sl, tp = ticket_levels(F.col("side"), F.col("ask"))
    trade = F.col("side").isin("buy", "sell")
    return priced.select(
        *KEY, "scored_at", "side", F.col("ask").alias("price"),
        F.when(trade, sl).alias("sl"), F.when(trade, tp).alias("tp"),
        F.when(trade, F.lit(volume)).alias("volume"),
    )


def ticket_writer(table: str, quotes: Callable[[], DataFrame]):
    """A ``foreachBatch`` function writing each batch's decisions to the ticket table.

    ``quotes`` is called for every batch and returns the quotes there are by then.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            price_decisions(batch, quotes()).select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{table}/v={batch_id}")
        finally:
            batch.unpersist()

    return write


def run_order_tickets(spark: SparkSession, data_dir: str, quotes: Callable[[], DataFrame], out_dir: str,
                      max_files: int | None = None, available_now: bool = True):
    """Start (and with ``available_now`` finish) the ticket stream over the score log."""
    scores = read_stream(spark, data_dir, "model_scores", max_files)
    q = (scores.writeStream.foreachBatch(ticket_writer(f"{out_dir}/tickets", quotes))
         .option("checkpointLocation", f"{out_dir}/_checkpoints/tickets"))
    if available_now:
        q = q.trigger(availableNow=True)
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query
