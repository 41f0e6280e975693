"""Continuous tick cleaning and closed-bar building.

Resent ticks count once: the clean table leaves out ids that it has stored,
the bars use streaming state that expires with a watermark (copies of a tick
are identical rows, so they share the event time that the watermark tracks).
Both write each micro-batch idempotently and restart from their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.sources.ticks import CLEAN_COLUMNS, is_valid_tick, tick_validity, with_mid_spread
from barwise.streaming.sources import batch_writer, read_stream


def clean_tick_stream(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean ticks with mid and spread, resent ones included, and the quarantine, as streams."""
    tagged = ticks.withColumn("reason", tick_validity())
    clean = with_mid_spread(tagged.filter(F.col("reason").isNull()).drop("reason")).select(*CLEAN_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def new_tick_writer(path: str):
    """A ``foreachBatch`` function that stores each tick once, however late or out of order it comes.

    Ticks lie by arrival day, so a batch is compared with the ids of its own
    days only. Earlier batches count, the batch's own folder does not: a replay
    writes the same rows again.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        new = df.dropDuplicates(["tick_id", "received_at"]).withColumn("day", F.to_date("received_at")).persist()
        try:
            if batch_id:
                days = [r.day for r in new.select("day").distinct().collect()]
                stored = (df.sparkSession.read.schema("tick_id long, received_at timestamp, day date, batch long").parquet(path)
                          .filter((F.col("batch") < batch_id) & F.col("day").isin(days)))
                new_rows = new.join(stored.select("tick_id", "received_at"), ["tick_id", "received_at"], "left_anti")
            else:
                new_rows = new
            new_rows.select(*CLEAN_COLUMNS, "day").write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")
        finally:
            new.unpersist()

    return write


def run_clean_ticks(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                    available_now: bool = True):
    """Start (and, with ``available_now``, finish) the tick-cleaning stream."""
    ticks = read_stream(spark, data_dir, "ticks", max_files)
    clean, quarantine = clean_tick_stream(ticks)
    q1 = (clean.writeStream.foreachBatch(new_tick_writer(f"{out_dir}/ticks"))
          .option("checkpointLocation", f"{out_dir}/_checkpoints/ticks"))
    q2 = (quarantine.writeStream.foreachBatch(batch_writer(f"{out_dir}/quarantine"))
          .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine"))
    if available_now:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    queries = [q1.start(), q2.start()]
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def tick_bar_stream(ticks: DataFrame, every: str = "15 minutes", lateness: str = "10 minutes") -> DataFrame:
    """Closed bid bars from a tick stream: each bar is emitted once, after the
    watermark (latest tick time minus ``lateness``) passes its end. Ticks
    arriving after that are dropped. Unusable quotes tell the time too: the
    filter mentions ``ts``, which keeps Spark from moving it below the watermark."""
    valid = (
        ticks.withWatermark("ts", lateness)
        .filter(F.when(F.col("ts").isNotNull(), is_valid_tick()).otherwise(False))
        .dropDuplicates(["tick_id", "ts"])
    )
    order = F.struct("ts", "tick_id")
    bars = valid.groupBy("symbol", F.window("ts", every).alias("w")).agg(
        F.min_by("bid", order).alias("open"),
        F.max("bid").alias("high"),
        F.min("bid").alias("low"),
        F.max_by("bid", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars.select("symbol", F.col("w.start").alias("ts"), "open", "high", "low", "close", "ticks")


def run_tick_bars(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                  available_now: bool = True, every: str = "15 minutes", lateness: str = "10 minutes"):
    """Start (and with ``available_now`` finish) the closed-bar stream over the tick table."""
    ticks = read_stream(spark, data_dir, "ticks", max_files)
    q = (tick_bar_stream(ticks, every, lateness).writeStream.outputMode("append")
         .foreachBatch(batch_writer(f"{out_dir}/bars"))
         .option("checkpointLocation", f"{out_dir}/_checkpoints/bars"))
    if available_now:
        q = q.trigger(availableNow=True)
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query
