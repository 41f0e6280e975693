"""Physical plans keep filters and column selection at the scan, prune sample
partitions, stay in the JVM where no recurrence is needed, and run the
recurrence solver once."""

import os

from pyspark.sql import functions as F

from barwise.operators.indicators import add_indicators, ema
from barwise.operators.series import with_positions
from barwise.plans import indicators, labels, training


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_label_scan_is_pruned_and_filtered(spark, sf001):
    text = _formatted(labels.labels_first_touch(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("real_volume" not in s and "spread" not in s for s in scans), scans
    assert "GreaterThan(open,0.0)" in text


def test_label_jobs_stay_in_the_jvm(spark, sf001):
    plan = _plan(labels.label_rule_agreement(spark, sf001))
    assert "Python" not in plan and "Pandas" not in plan


def test_recurrences_solve_once(spark, sf001):
    plan = _plan(indicators.ema_lengths(spark, sf001))
    # one pass solving the row blocks, one tiny pass chaining block carries
    assert plan.count("FlatMapGroupsInPandas") == 2


def _small_series(spark):
    """Made-up bars of 40 symbols."""
    return with_positions(spark.range(4000).selectExpr("concat('s', id % 40) symbol", "timestamp_seconds(id * 900) ts", "double(id) close"))


def test_short_series_are_solved_over_all_partitions(spark):
    found = add_indicators(_small_series(spark), [ema(12)], short=True)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_positions_never_broadcast_the_rows(spark):
    assert "BroadcastHashJoin" not in _plan(_small_series(spark))


def test_tick_scan_reads_only_needed_columns(spark, sf001):
    text = _formatted(labels.resample_ticks(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("received_at" not in s and "volume" not in s for s in scans), scans


def test_reading_one_sample_partition_prunes(spark, sf001, scratch):
    path = f"{scratch}/pruned_samples"
    df = spark.createDataFrame(
        [("a", "train", 1), ("a", "test", 2), ("b", "test", 3)], "setting string, split string, v int")
    training.write_samples(df, path)
    part = training.read_samples(spark, path, "a", "test")
    text = _formatted(part)
    assert "PartitionFilters" in text and "setting" in text.split("PartitionFilters")[1].splitlines()[0]
    assert [r.v for r in part.collect()] == [2]
    # writing again replaces partitions instead of adding to them
    training.write_samples(df.filter(F.col("v") == 2), path)
    assert spark.read.parquet(path).count() == 3


def test_overlapping_matrices_are_stored_small(spark, scratch):
    """Neighbours share 29 of 30 rows, so a sample takes little more room than its newest row; made-up values."""
    value = lambda k, c: F.xxhash64(k, F.lit(c)) / F.lit(1e18)
    x = F.transform(F.sequence(F.col("id"), F.col("id") + 29), lambda k: F.array(*[value(k, c) for c in range(4)]))
    df = spark.range(0, 20000, 1, 1).select(x.alias("x"), (F.col("id") % 2).alias("setting"), F.lit("train").alias("split"))
    setting, path = "spark.sql.maxConcurrentOutputFileWriters", os.path.join(scratch, "small")
    before = spark.conf.get(setting)
    training.write_samples(df, path)
    stored = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)
    assert stored < 20000 * 30 * 4 * 8 / 12
    assert spark.conf.get(setting) == before
    assert spark.read.parquet(path).agg(F.sum(F.hash("x"))).first() == df.agg(F.sum(F.hash("x"))).first()
