"""Tables kept as numbered folders ``v=N`` of Parquet files, each complete once Spark has marked it as written."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished_versions(spark: SparkSession, table: str, prefix: str = "v=") -> list[int]:
    """Numbers of the folders below ``table`` that were written to their end, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(table)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    folders = [f.getPath() for f in files.listStatus(root) if f.getPath().getName().startswith(prefix)]
    return sorted(int(f.getName().removeprefix(prefix)) for f in folders if files.exists(path(f, "_SUCCESS")))
