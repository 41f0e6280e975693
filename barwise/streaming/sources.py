"""Streaming reads of the input tables and idempotent per-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.sources.schemas import TABLES


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir`` with its explicit schema.

    ``{name}.parquet`` may be a folder of files (each new file is new input)
    or a single file; other files matching ``{name}*.parquet`` in the folder
    also count, so new parts can be dropped beside it.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def batch_writer(path: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own folder
    ``batch={id}``, replacing it: replaying a batch after a failure rewrites
    the same rows instead of adding them again."""

    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch folders written by ``batch_writer`` as one table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.option("basePath", path).parquet(f"{path}/batch=*")
    return df.drop("batch")
