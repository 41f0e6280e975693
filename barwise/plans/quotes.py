"""Jobs that measure the quote stream or complete bars from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans.labels import resample_ticks
from barwise.session import job_dir, prepare
from barwise.sources.rates import bars_from_rates
from barwise.sources.tables import load
from barwise.sources.ticks import valid_ticks

BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "tick_volume")


def spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted spread in points per symbol and UTC hour: count, mean, median and 95th percentile.

    Spreads are whole points, so the exact percentiles count few distinct values.
    """
    prepare(spark)
    ticks = valid_ticks(load(spark, data_dir, "ticks"), ["tick_id", "symbol", "ts", "bid", "ask"])
    points = F.round((F.col("ask") - F.col("bid")) / F.col("point"))
    spreads = ticks.join(load(spark, data_dir, "instruments").select("symbol", "point"), "symbol").select(
        "symbol", F.hour("ts").alias("hour"), points.alias("points"))
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY points)")
    return spreads.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("points").alias("mean_points"),
        share(0.5).alias("median_points"), share(0.95).alias("p95_points"))


def repair_bar_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Broker bars, with missing and broken ones between a symbol's first and last built from its quotes.

    ``source`` tells where a bar comes from. Times without bar and quotes stay
    missing. The table is written; a re-run replaces it.
    """
    prepare(spark)
    bars = bars_from_rates(load(spark, data_dir, "rates")).select(*BAR_COLUMNS).dropDuplicates(["symbol", "ts"])
    spans = bars.groupBy("symbol").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    built = (resample_ticks(spark, data_dir).withColumnRenamed("ticks", "tick_volume")
             .join(spans, "symbol").filter(F.col("ts").between(F.col("first"), F.col("last")))
             .join(bars.select("symbol", "ts"), ["symbol", "ts"], "left_anti"))
    out = bars.withColumn("source", F.lit("rates")).unionByName(built.select(*BAR_COLUMNS, F.lit("ticks").alias("source")))
    path = out_dir or job_dir(spark, "repaired_bars")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
