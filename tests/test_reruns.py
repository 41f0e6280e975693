"""Jobs that store tables replace them on a re-run; nothing of an earlier input stays."""

import os

import pytest
from pyspark.sql import functions as F

from barwise.plans import indicators, ingest, training


def _input(spark, source, folder, rates=None, settings=None):
    """A data folder with the given tables and the others as they are."""
    for name, df in (("rates", rates), ("barrier_settings", settings)):
        df = spark.read.parquet(f"{source}/{name}.parquet") if df is None else df
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_reruns_replace_tables(spark, sf0001, scratch):
    base = os.path.join(scratch, "reruns")
    for job, sub in ((indicators.indicator_table, "ind"), (ingest.ingest_rates, "rates")):
        out = os.path.join(base, sub)
        first = job(spark, sf0001, out_dir=out).count()
        again = job(spark, sf0001, out_dir=out).count()
        assert first == again and first > 0, (sub, first, again)


@pytest.mark.parametrize("job", [training.training_set_job, training.training_sets_by_setting, training.samples_store])
def test_shorter_input_leaves_no_old_samples(spark, sf0001, scratch, job):
    rates = spark.read.parquet(f"{sf0001}/rates.parquet")
    settings = spark.read.parquet(f"{sf0001}/barrier_settings.parquet")
    start = rates.agg(F.min("time")).first()[0]
    base = os.path.join(scratch, "shorter", job.__name__)
    short = _input(spark, sf0001, f"{base}/in", rates.filter(F.col("time") < start + 250 * 900), settings.filter("setting = 'tp_15_sl_10'"))
    assert job(spark, sf0001, out_dir=f"{base}/old").count() > 0
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(job(spark, short, out_dir=f"{base}/old")) == rows(job(spark, short, out_dir=f"{base}/fresh"))


def test_no_anchor_gives_an_empty_table(spark, sf0001, scratch):
    few = _input(spark, sf0001, os.path.join(scratch, "few"), spark.read.parquet(f"{sf0001}/rates.parquet").limit(5))
    assert training.training_set_job(spark, few, out_dir=os.path.join(scratch, "few_out")).count() == 0


def test_rejected_lines_are_quarantined(spark, sf0001, scratch):
    out = os.path.join(scratch, "flagship")
    training.training_set_from_files(spark, sf0001, out_dir=out)
    _, rejected = ingest.bar_file_table(spark, sf0001)
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected.count() > 0


def test_null_price_is_quarantined(spark, scratch):
    path = os.path.join(scratch, "null_price", "rates.parquet")
    spark.sql("select 'EURUSD' symbol, 900L time, cast(null as double) open, 1.2D high, 1.0D low, 1.1D close, "
              "5L tick_volume, 7 spread, 0L real_volume").write.parquet(path)
    out = os.path.join(scratch, "null_price_out")
    assert ingest.ingest_rates(spark, os.path.dirname(path), out_dir=out).count() == 0
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
