"""How well a value alone tells two groups apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import materialize


def separation(samples: DataFrame, keys: list[str], value: str, first: str) -> DataFrame:
    """Per ``keys``: ``firsts``, ``others`` and ``auc``, the share of all pairs of one of each in which the first has the greater value.

    ``first`` is a boolean column. Equal values count half; ``auc`` is null
    without pairs. Rows whose value, key or group is null are left out.

    Counts by value are dealt out in order of value, so that a key with many
    values spreads over many tasks. Each task ranks its own stretch and starts
    from what all earlier stretches hold.
    """
    usable = samples.dropna(subset=[*keys, value, first])
    counts = usable.groupBy(*keys, F.col(value).alias("_value")).agg(
        F.count_if(first).alias("_firsts"), F.count_if(~F.col(first)).alias("_others"))
    dealt = materialize(counts.repartitionByRange(*keys, "_value").withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(*keys, "_part").agg(F.sum("_others").alias("_sum")).select(
        *keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    smaller = Window.partitionBy(*keys, "_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_others").over(smaller), F.lit(0))
    won = F.col("_firsts") * (F.col("_carried") + F.col("_below") + F.col("_others") / 2)
    return dealt.withColumn("_below", below).join(carried, [*keys, "_part"]).groupBy(*keys).agg(
        F.sum("_firsts").alias("firsts"), F.sum("_others").alias("others"), F.sum(won).alias("_won")).select(
        *keys, "firsts", "others", F.try_divide("_won", F.col("firsts").cast("double") * F.col("others")).alias("auc"))
