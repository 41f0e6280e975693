"""Load the input tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.sources.schemas import TABLES


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with the table's declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(TABLES[name]).parquet(path)
