"""Session helpers shared by jobs: time zone and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Conf key naming the folder that a job writes its tables to. When it is not
# set, jobs fall back to a fresh folder under the cluster's checkpoint dir.
OUTPUT_DIR_CONF = "barwise.output.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; bar times are UTC by definition."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value`` for a while."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local temporary folder is
    not visible to other executors, so jobs never invent one.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    base = conf_dir or sc_dir
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A folder for one job's output tables.

    Uses ``barwise.output.dir`` when set (stable, so re-runs overwrite), else a
    new folder under the shared checkpoint dir for this run.
    """
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    if out:
        return f"{out.rstrip('/')}/{name}"
    return f"{shared_dir(spark)}/barwise-{uuid.uuid4().hex[:12]}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job (never reused)."""
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    base = out.rstrip("/") if out else shared_dir(spark)
    return f"{base}/barwise-{uuid.uuid4().hex[:12]}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from it.

    Used where one computed table feeds several branches (a fit and its
    application, a global filter and the rows it selects): every branch reads
    the stored rows instead of recomputing them, and a lost executor never
    forces the whole lineage to be replayed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
