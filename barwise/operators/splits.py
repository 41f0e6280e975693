"""Positional splits, newest-N selection and seeded permutations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.series import LEN, POS


def round_half_up(x: Column) -> Column:
    """round() of a non-negative number with halves away from zero."""
    return F.round(x, 0).cast("long")


def train_test_split(train: float = 0.8, pos: str = POS, n: str = LEN) -> Column:
    """'train' for positions before ``round(train * N)``, else 'test'."""
    cut = round_half_up(F.col(n) * F.lit(train))
    return F.when(F.col(pos) < cut, F.lit("train")).otherwise(F.lit("test"))


def chronological_split(series: DataFrame, train: float = 0.8, validation: float = 0.1,
                        evaluation: float = 0.6, gap: int = 0) -> DataFrame:
    """Assign train / validation / evaluation / holdout by position.

    ``T = round(train * N)`` cuts train from test; the last ``validation``
    share of train (from ``floor((1 - validation) * T)``) validates; the first
    ``round(evaluation * (N - T))`` test rows evaluate; the rest is holdout.
    With ``gap`` the first ``gap`` rows after the cut are marked 'gap' and
    belong to no split, so look-ahead windows of train rows never reach test
    rows.
    """
    n, j = F.col(LEN), F.col(POS)
    t = round_half_up(n * F.lit(train))
    v = F.floor(t * F.lit(1.0 - validation))
    e = round_half_up((n - t) * F.lit(evaluation))
    split = (
        F.when(j < v, "train").when(j < t, "validation").when(j < t + F.lit(gap), "gap")
        .when(j < t + e, "evaluation").otherwise("holdout")
    )
    return series.withColumn("split", split)


def last_n(series: DataFrame, n: int) -> DataFrame:
    """Newest ``n`` rows per series with ``rank`` 1 for the newest."""
    rank = (F.col(LEN) - F.col(POS)).cast("int")
    return series.withColumn("rank", rank).filter(F.col("rank") <= n)


def seeded_positions(df: DataFrame, seed: int, keys: list[str], name: str = "pos",
                     bucket_bits: int = 20) -> DataFrame:
    """Give every row a position in one seeded random order (a permutation of 0..n-1).

    The order sorts by ``xxhash64(seed, keys)`` then the keys, so it depends
    only on the seed and the rows' keys. Positions come from per-bucket row
    numbers plus bucket offsets (a table of at most ``2**bucket_bits`` rows),
    so no single task sorts all rows.
    """
    key = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    shift = 64 - bucket_bits
    staged = df.withColumn("_key", key).withColumn("_bucket", F.shiftright("_key", shift))
    local = staged.withColumn(
        "_li", F.row_number().over(Window.partitionBy("_bucket").orderBy("_key", *keys)) - 1
    )
    counts = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_cnt")).alias("_off"),
    )
    return (
        local.join(offsets, "_bucket")
        .withColumn(name, (F.col("_off") + F.col("_li")).cast("long"))
        .drop("_key", "_bucket", "_li", "_off")
    )
