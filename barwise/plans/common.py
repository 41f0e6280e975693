"""Shared inputs of the jobs: positioned bar series and their parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators.series import block_rows
from barwise.session import prepare
from barwise.sources.rates import rate_series
from barwise.sources.tables import load

# Barrier settings used throughout the project's labelling jobs:
# stop 0.0010, target 0.0015, horizon 15 bars, look-back 30 bars.
SL = 0.0010
TP = 0.0015
HORIZON = 15
LOOK_BACK = 30
# Sample builders' look-back (21 rows) and horizon argument.
SAMPLE_BACK = 20
SAMPLE_FORWARD = 15


def rates_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean positioned bars of ``rates`` in ``data_dir``."""
    prepare(spark)
    return rate_series(load(spark, data_dir, "rates"))


def short_series(spark: SparkSession, data_dir: str) -> bool:
    """True if every symbol's bars fit in one block, told by the number of its rows in ``rates``."""
    longest = load(spark, data_dir, "rates").groupBy("symbol").count().agg({"count": "max"}).first()[0]
    return (longest or 0) <= rows(spark)


def rows(spark: SparkSession) -> int:
    """Rows per series block for this session."""
    return block_rows(spark)
