"""Jobs that help to choose what a model is given."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.separation import separation
from barwise.plans.indicators import KEYS, directional_index, indicator_table_frame, oscillator_table
from barwise.plans.labels import rate_labels
from barwise.session import materialize

BUY, SELL = 0, 1
# Digits that count: recurrences computed in another order differ beyond them.
DECIMALS = 9


def label_separation(tables: list[DataFrame], labels: DataFrame) -> DataFrame:
    """Per symbol and column of ``tables``: buy and sell bars, and how often a buy bar has the greater value.

    Tables and labels have symbol and ts; bars with other labels than buy and sell do not count.
    """
    chosen = labels.filter(F.col("label").isin(BUY, SELL)).select(*KEYS, (F.col("label") == BUY).alias("buy"))
    values = []
    for table in tables:
        names = [c for c in table.columns if c not in KEYS]
        rounded = table.select(*KEYS, *[F.round(F.col(c).cast("double"), DECIMALS).alias(c) for c in names])
        values.append(rounded.join(chosen, [*KEYS]).unpivot(["symbol", "buy"], names, "indicator", "value"))
    return separation(reduce(DataFrame.unionByName, values), ["symbol", "indicator"], "value", "buy").withColumnsRenamed(
        {"firsts": "buys", "others": "sells"})


def indicator_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each indicator alone tells bars before a rise from bars before a fall, per symbol.

    0.5 tells nothing; values near 0 or 1 tell the two apart.
    """
    tables = [build(spark, data_dir) for build in (indicator_table_frame, oscillator_table, directional_index)]
    return label_separation(tables, materialize(rate_labels(spark, data_dir)))
