"""Ingestion jobs: validate raw inputs into keyed tables plus quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import fresh_dir, job_dir, prepare
from barwise.sources.bar_files import parse_bar_lines, read_bars_dir
from barwise.sources.rates import ingest_rates as split_rates
from barwise.sources.scores import KEY, latest_scores
from barwise.sources.tables import load
from barwise.sources.ticks import ingest_ticks as split_ticks
from barwise.sources.versions import finished_versions


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def ingest_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean 15-minute bar table keyed by (symbol, ts), invalid bars quarantined.

    A re-run overwrites both tables."""
    prepare(spark)
    bars, quarantine = split_rates(load(spark, data_dir, "rates"))
    base = out_dir or job_dir(spark, "ingest_rates")
    _write(bars, f"{base}/bars")
    _write(quarantine, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/bars")


def ingest_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean tick table (one row per tick_id, with mid and spread); unusable quotes quarantined."""
    prepare(spark)
    clean, quarantine = split_ticks(load(spark, data_dir, "ticks"))
    base = out_dir or job_dir(spark, "ingest_ticks")
    _write(clean, f"{base}/ticks")
    _write(quarantine, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/ticks")


def bar_file_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bars and quarantine parsed from the folder's bar-file lines."""
    prepare(spark)
    return parse_bar_lines(load(spark, data_dir, "bar_lines"))


def ingest_bar_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed bar table parsed from exported bar-file lines; rejected lines quarantined."""
    bars, quarantine = bar_file_table(spark, data_dir)
    base = out_dir or job_dir(spark, "ingest_bar_files")
    _write(bars, f"{base}/bars")
    _write(quarantine, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/bars")


def merge_bar_files(spark: SparkSession, folder: str, out_dir: str | None = None, sep: str = ";") -> DataFrame:
    """All exported bar files below ``folder`` appended into one typed table, one row per readable line.

    Beside the table, a quarantine holds each rejected line with its file and
    reason, and a report how many lines of each file were accepted, skipped and
    rejected. A re-run replaces all three.
    """
    prepare(spark)
    base = out_dir or job_dir(spark, "merge_bar_files")
    for table, name in zip(read_bars_dir(spark, folder, sep), ("bars", "quarantine", "files"), strict=True):
        _write(table, f"{base}/{name}")
    return spark.read.parquet(f"{base}/bars")


SCORE_COLUMNS = ("symbol", "ts", "model", "p_buy", "p_sell", "p_hold", "scored_at")


def current_scores(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a current-scores table, or None."""
    versions = finished_versions(spark, table)
    return spark.read.parquet(f"{table}/v={versions[-1]}") if versions else None


def merge_scores(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of score rows into the current-scores table at ``table``.

    The table keeps one row per (symbol, ts, model): the scoring with the
    greatest ``scored_at``. Rows with null probs or not three probabilities are
    ignored. Each merge writes a new complete version (``v=N``) and readers take
    the newest finished one, so a failed merge leaves the table as it was and
    re-applying a batch changes nothing.
    """
    incoming = latest_scores(batch, require_three=True).select(
        *KEY, F.element_at("probs", 1).alias("p_buy"), F.element_at("probs", 2).alias("p_sell"),
        F.element_at("probs", 3).alias("p_hold"), "scored_at")
    current = current_scores(spark, table)
    merged = incoming if current is None else current.select(*SCORE_COLUMNS).unionByName(incoming)
    payload = F.struct("p_buy", "p_sell", "p_hold", "scored_at")
    order = F.struct("scored_at", "p_buy", "p_sell", "p_hold")
    result = merged.groupBy(*KEY).agg(F.max_by(payload, order).alias("_s")).select(
        *KEY, "_s.p_buy", "_s.p_sell", "_s.p_hold", "_s.scored_at")
    versions = finished_versions(spark, table)
    nxt = (versions[-1] + 1) if versions else 0
    result.write.mode("error").parquet(f"{table}/v={nxt}")
    return spark.read.parquet(f"{table}/v={nxt}")


def upsert_model_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the model score log into a new current-scores table; return that table.

    With ``out_dir`` naming an existing table the log is merged into it.
    """
    prepare(spark)
    table = out_dir or fresh_dir(spark, "current_scores")
    return merge_scores(spark, table, load(spark, data_dir, "model_scores")).select(*SCORE_COLUMNS)
