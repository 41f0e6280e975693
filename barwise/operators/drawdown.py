"""Running totals over time: where they end, and how deep they fall below an earlier height."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 7 * 86_400


def deepest_fall(gains: DataFrame, keys: list[str], time: str, value: str, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Per ``keys``: ``total`` of all gains and ``fall``, the most by which the running total drops below an earlier height.

    The total starts at 0, which counts as a height. Gains of equal time are one
    step; rows without a time or gain are ignored. Each block of time is summed
    up by its total, highest and lowest point and deepest fall; these are
    chained in order, so no task sees more than a block of steps.
    """
    block = F.floor(F.unix_micros(time) / (block_seconds * 1_000_000))
    steps = gains.dropna(subset=[time, value]).groupBy(*keys, block.alias("_block"), F.col(time).alias("_time")).agg(F.sum(value).alias("_gain"))
    ordered = Window.partitionBy(*keys, "_block").orderBy("_time")
    totals = steps.withColumn("_sum", F.sum("_gain").over(ordered))
    falls = totals.withColumn("_fall", F.max("_sum").over(ordered) - F.col("_sum"))
    blocks = falls.groupBy(*keys, "_block").agg(
        F.max_by("_sum", "_time").alias("_end"), F.max("_sum").alias("_high"), F.min("_sum").alias("_low"), F.max("_fall").alias("_fall"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    chained = blocks.withColumn("_start", F.coalesce(F.sum("_end").over(before), F.lit(0.0)))
    height = F.greatest(F.lit(0.0), F.max(F.col("_start") + F.col("_high")).over(before))
    chained = chained.withColumn("_from_before", height - F.col("_start") - F.col("_low"))
    return chained.groupBy(*keys).agg(F.sum("_end").alias("total"), F.greatest(F.max("_fall"), F.max("_from_before"), F.lit(0.0)).alias("fall"))
