"""Training-set jobs: features, positional split, train-fitted scaling,
per-split anchors, look-back matrices and first-touch labels, written as
Parquet partitioned by barrier setting and split."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import one_hot
from barwise.operators import indicators as ind
from barwise.operators import labels as L
from barwise.operators.barriers import first_touch_labels
from barwise.operators.frames import drop_warmup
from barwise.operators.indicators import add_indicators
from barwise.operators.scaling import apply_minmax, fit_minmax
from barwise.operators.series import LEN, POS, windowed, with_positions
from barwise.operators.splits import train_test_split
from barwise.plans.common import HORIZON, LOOK_BACK, SL, TP, rates_bars, rows
from barwise.plans.indicators import distance_specs
from barwise.plans.labels import read_settings, setting_values
from barwise.session import job_dir

FEATURES = ["ema_short", "ema_mid", "ema_long", "atr"]
# Column order of the model input matrix.
X_ORDER = ["ema_mid", "ema_long", "ema_short", "atr"]
DEFAULT_SETTING = "tp_15_sl_10"
# Partitions that a task writes side by side; with more of them, Spark sorts the rest by partition first.
OPEN_FILES = 32
# Neighbouring samples share all but one row of their matrices. Compression finds the copies if values are written in
# full rather than as dictionary numbers. Small row groups keep the open files of a task small in memory.
FILE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary#x.list.element.list.element": "false", "parquet.block.size": 8 << 20}


def split_features(bars: DataFrame, rows_: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scaled features split 80/20 per symbol, the scaler statistics, and the
    persisted feature table both derive from (unpersist it when done).

    Features are the EMA 50/100/200 distances from close and ATR 14. Rows with
    any missing feature (the warm-up) are dropped and the rest renumbered;
    ``split`` cuts at ``round(0.8 N)``; features are scaled to [-1, 1] with
    the symbol's train min and max (prices stay unscaled). Within each split
    rows get their own positions (``i``, ``n_bars``) keyed by ``series``.
    """
    specs = distance_specs() + [ind.atr(14)]
    feats = add_indicators(bars, specs, rows=rows_).withColumnRenamed("atr_14", "atr")
    feats = drop_warmup(feats.select("symbol", "ts", "open", "high", "low", "close", *FEATURES), FEATURES)
    # Both the scaler statistics and the samples read this table: keep it
    # rather than run the indicator pipeline twice.
    feats = with_positions(feats).withColumn("split", train_test_split()).persist(StorageLevel.MEMORY_AND_DISK)
    stats = fit_minmax(feats, FEATURES, where=F.col("split") == "train")
    scaled = apply_minmax(feats, stats, FEATURES)
    cut = F.round(F.col(LEN) * F.lit(0.8)).cast("int")
    scaled = scaled.select(
        "symbol", "ts", "high", "low", "close", *FEATURES, "split",
        F.struct("symbol", "split").alias("series"),
        F.when(F.col("split") == "train", F.col(POS)).otherwise(F.col(POS) - cut).cast("int").alias(POS),
        F.when(F.col("split") == "train", cut).otherwise(F.col(LEN) - cut).alias(LEN),
    )
    return scaled, stats, feats


def _split_windows(scaled: DataFrame, back: int, fwd: int, rows_: int) -> DataFrame:
    cols = {
        "xall": lambda w: F.collect_list(F.array(*X_ORDER)).over(w.rowsBetween(-back, -1)),
        "future": lambda w: F.collect_list(F.struct("high", "low")).over(w.rowsBetween(1, fwd)),
    }
    return windowed(scaled, cols, back=back, fwd=fwd, by="series", rows=rows_)


def training_samples(bars: DataFrame, rows_: int, sl: float = SL, tp: float = TP,
                     h: int = HORIZON, back: int = LOOK_BACK) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Samples (symbol, ts, split, x, label, onehot) for one barrier setting,
    the scaler, and the persisted feature table to unpersist when done."""
    scaled, stats, cached = split_features(bars, rows_)
    out = _split_windows(scaled, back, h, rows_)
    out = out.filter((F.col(POS) > back) & (F.col(POS) + h <= F.col(LEN) - 1))
    label = L.label_first_touch(F.col("close"), F.col("future"), sl, tp, h).cast("int")
    out = out.select("symbol", "ts", "split", F.col("xall").alias("x"), label.alias("label"))
    return out.withColumn("onehot", one_hot("label")), stats, cached


def samples_for_settings(bars: DataFrame, settings: list[dict], rows_: int
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Samples for every barrier setting from one window pass of the longest
    look-back and horizon; each setting reads its own slices. Also returns
    the scaler and the persisted feature table to unpersist when done."""
    scaled, stats, cached = split_features(bars, rows_)
    max_b = max(int(s["look_back"]) for s in settings)
    labelled = first_touch_labels(scaled, setting_values(settings), by="series", rows=rows_)
    out = windowed(labelled, {"xall": lambda w: F.collect_list(F.array(*X_ORDER)).over(w.rowsBetween(-max_b, -1))},
                   back=max_b, by="series", rows=rows_)
    per = []
    for n, s in enumerate(settings):
        b = int(s["look_back"])
        ok = F.col(POS) > b
        label = F.col("labels")[n]  # null without a full horizon
        per.append(F.struct(
            F.lit(s["setting"]).alias("setting"),
            F.when(ok & label.isNotNull(), F.slice("xall", -b, b)).alias("x"),
            F.when(ok, label).alias("label"),
        ))
    out = out.select("symbol", "ts", "split", F.inline(F.array(*per))).filter(F.col("label").isNotNull())
    out = out.withColumn("onehot", one_hot("label"))
    return out.select("setting", "symbol", "ts", "split", "x", "label", "onehot"), stats, cached


def write_samples(samples: DataFrame, path: str, whole_table: bool = False) -> None:
    """Write samples partitioned by setting and split.

    Replaces the partitions present in ``samples``, so that one setting can be
    added to a table; with ``whole_table`` nothing of an earlier run stays.
    The samples keep their order and are not sorted by partition, which would
    spill all matrices.
    """
    mode = "static" if whole_table else "dynamic"
    conf, name = samples.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_FILES)
    try:
        (samples.write.mode("overwrite").option("partitionOverwriteMode", mode).options(**FILE_OPTIONS)
         .partitionBy("setting", "split").parquet(path))
    finally:
        conf.set(name, before)


def read_samples(spark: SparkSession, path: str, setting: str, split: str) -> DataFrame:
    """One (setting, split) partition of a sample table; pruned at the scan."""
    return one_partition(spark.read.parquet(path), setting, split)


def one_partition(samples: DataFrame, setting: str, split: str) -> DataFrame:
    """The samples of one setting and split."""
    return samples.filter((F.col("setting") == setting) & (F.col("split") == split))


def _store(spark: SparkSession, samples: DataFrame, stats: DataFrame, base: str) -> DataFrame:
    """Write a job's samples and scaler, and read the samples back; without any there are no files to tell the schema."""
    write_samples(samples, f"{base}/samples", whole_table=True)
    stats.write.mode("overwrite").parquet(f"{base}/scaler")
    return spark.read.schema(samples.schema).parquet(f"{base}/samples")


def train_class_distribution(samples: DataFrame) -> DataFrame:
    """Samples per label in the train split, largest first."""
    return samples.filter(F.col("split") == "train").groupBy("label").count().orderBy(F.desc("count"), "label")


def _training_set(spark: SparkSession, bars: DataFrame, base: str) -> DataFrame:
    samples, stats, cached = training_samples(bars, rows(spark))
    samples = samples.withColumn("setting", F.lit(DEFAULT_SETTING))
    stored = _store(spark, samples, stats, base)
    cached.unpersist()
    train_class_distribution(stored).write.mode("overwrite").parquet(f"{base}/train_class_distribution")
    return stored.select("symbol", "ts", "split", "x", "label", "onehot")


def training_set_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scaled first-touch look-back training set from rate bars, written with its scaler."""
    return _training_set(spark, rates_bars(spark, data_dir), out_dir or job_dir(spark, "training_set"))


def training_set_from_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same training set built from a folder of exported semicolon bar files; rejected lines are quarantined."""
    from barwise.plans.ingest import bar_file_table

    base = out_dir or job_dir(spark, "training_set_from_files")
    bars, quarantine = bar_file_table(spark, data_dir)
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    return _training_set(spark, with_positions(bars), base)


def training_sets_by_setting(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training sets for every barrier setting, stored partitioned by setting and split."""
    settings = read_settings(spark, data_dir)
    samples, stats, cached = samples_for_settings(rates_bars(spark, data_dir), settings, rows(spark))
    stored = _store(spark, samples, stats, out_dir or job_dir(spark, "training_sets_by_setting"))
    cached.unpersist()
    return stored.select("setting", "symbol", "ts", "split", "x", "label", "onehot")


def samples_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all settings' samples, then read back setting tp_15_sl_10, split test."""
    settings = read_settings(spark, data_dir)
    samples, stats, cached = samples_for_settings(rates_bars(spark, data_dir), settings, rows(spark))
    stored = _store(spark, samples, stats, out_dir or job_dir(spark, "samples_store"))
    cached.unpersist()
    back = one_partition(stored, DEFAULT_SETTING, "test")
    return back.select("symbol", "ts", "x", "label", "onehot")
