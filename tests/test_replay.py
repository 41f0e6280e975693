"""Inputs and orders as they stood at every bar of a history."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators.series import running_extremes


def _cut(spark, source, folder, share):
    """A data folder whose rates end early; the other tables stay as they are."""
    rates = spark.read.parquet(f"{source}/rates.parquet")
    low, high = rates.agg(F.min("time"), F.max("time")).first()
    rates.filter(F.col("time") < low + (high - low) * share).write.mode("overwrite").parquet(f"{folder}/rates.parquet")
    spark.read.parquet(f"{source}/ticks.parquet").write.mode("overwrite").parquet(f"{folder}/ticks.parquet")
    return folder


def last_return_decides():
    """A made-up model: sure of a buy where the last scaled return is positive, of a sell elsewhere."""
    def predict(x1, x2):
        up = x1[:, -1, 2] > 0
        return np.stack([up, ~up, 0 * up], axis=1).astype(float)

    return predict


def test_running_extremes_with_carries(spark):
    rows = [("a", k, float(v) if v % 5 else None) for k, v in enumerate(np.random.default_rng(1).integers(-50, 50, 100).tolist())]
    df = spark.createDataFrame(rows, "symbol string, i int, v double")
    for r in running_extremes(df, ["v"], rows=7).collect():
        seen = [v for _, k, v in rows if k <= r.i and v is not None]
        assert (r.v_min, r.v_max) == (min(seen, default=None), max(seen, default=None))
