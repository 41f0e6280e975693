"""Labelling jobs: barrier labels, their comparisons and class statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import one_hot
from barwise.operators import labels as L
from barwise.operators.barriers import first_touch_labels
from barwise.operators.resample import resample_ticks as resample
from barwise.operators.series import LEN, POS, with_positions
from barwise.operators.metrics import balanced_weights
from barwise.operators.splits import seeded_positions
from barwise.plans.common import HORIZON, SL, TP, rates_bars, rows
from barwise.session import prepare
from barwise.sources.tables import load
from barwise.sources.ticks import valid_ticks

KEYS = ("symbol", "ts")


def _labelled(spark: SparkSession, data_dir: str, rules: dict) -> DataFrame:
    bars = rates_bars(spark, data_dir)
    return L.label_anchors(bars, HORIZON, rules, rows=rows(spark))


def first_touch_rule(sl=SL, tp=TP, h=HORIZON):
    """First-touch label as a function of close and future path."""
    return lambda c, fut: L.label_first_touch(c, fut, sl, tp, h)


def full_horizon_rule(sl=SL, tp=TP):
    """Full-horizon label as a function of close and future path."""
    return lambda c, fut: L.label_full_horizon(c, fut, sl, tp)


def last_touch_rule(sl=SL, tp=TP, h=HORIZON):
    """Last-touch label as a function of close and future path."""
    return lambda c, fut: L.label_last_touch(c, fut, sl, tp, h)


def labels_full_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-horizon barrier label of every bar with 15 bars after it."""
    return _labelled(spark, data_dir, {"label": full_horizon_rule()}).select(*KEYS, "label")


def rate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch labels (symbol, ts, label) of the clean rate bars."""
    return _labelled(spark, data_dir, {"label": first_touch_rule()}).select(*KEYS, "label")


def labels_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch barrier label of every bar with 15 bars after it."""
    return rate_labels(spark, data_dir)


def labels_first_touch_with_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch label when the entry bar's own range counts too, for entries that are open while their bar runs."""
    bars = rates_bars(spark, data_dir)
    rules = {"label": first_touch_rule(h=HORIZON + 1)}  # the path holds the entry bar as well
    return L.label_anchors(bars, HORIZON, rules, rows=rows(spark), include_entry=True).select(*KEYS, "label")


def labels_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-touch barrier label (the sample builders' rule) of every complete bar."""
    return _labelled(spark, data_dir, {"label": last_touch_rule()}).select(*KEYS, "label")


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors per symbol for each combination of full-horizon, first-touch and
    last-touch labels."""
    rules = {"l1": full_horizon_rule(), "l2": first_touch_rule(), "l3": last_touch_rule()}
    return (
        _labelled(spark, data_dir, rules)
        .groupBy("symbol", "l1", "l2", "l3")
        .agg(F.count(F.lit(1)).alias("bars"))
    )


def read_settings(spark: SparkSession, data_dir: str) -> list[dict]:
    """The barrier settings table as parameters (it is a small fixed table)."""
    settings = load(spark, data_dir, "barrier_settings")
    return [r.asDict() for r in sorted(settings.collect(), key=lambda r: r["setting"])]


def setting_values(settings: list[dict]) -> list[tuple[float, float, int]]:
    """Stop, target and horizon of each setting."""
    return [(float(s["sl"]), float(s["tp"]), int(s["look_forward"])) for s in settings]


def barrier_grid_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch label counts per barrier setting and symbol.

    Settings that share a stop or target distance share its search.
    """
    settings = read_settings(spark, data_dir)
    bars = rates_bars(spark, data_dir).select("symbol", POS, LEN, "high", "low", "close")
    labelled = first_touch_labels(bars, setting_values(settings), rows=rows(spark))
    names = F.array(*[F.lit(s["setting"]) for s in settings])
    return (
        labelled.select("symbol", F.inline(F.arrays_zip(names.alias("setting"), F.col("labels").alias("label"))))
        .filter(F.col("label").isNotNull())
        .groupBy("setting", "symbol", "label")
        .agg(F.count(F.lit(1)).alias("bars"))
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch label counts over all symbols, largest class first."""
    return (
        rate_labels(spark, data_dir)
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("samples"))
        .orderBy(F.desc("samples"), F.asc("label"))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the first-touch classes."""
    return balanced_weights(rate_labels(spark, data_dir))


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch labels with a length-3 indicator vector."""
    return rate_labels(spark, data_dir).withColumn("onehot", one_hot("label"))


SHUFFLE_SEED = 42


def shuffle_samples(spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """First-touch labelled bars in one seeded random order (``pos``)."""
    return seeded_positions(rate_labels(spark, data_dir), seed, ["symbol", "ts"])


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks, each once, with the columns bid bars need."""
    prepare(spark)
    return valid_ticks(load(spark, data_dir, "ticks"), ["tick_id", "symbol", "ts", "bid"])


def resample_ticks(spark: SparkSession, data_dir: str, every_seconds: int = 900) -> DataFrame:
    """15-minute bid bars per symbol from valid ticks."""
    return resample(clean_ticks(spark, data_dir), every_seconds)


def resample_bars_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars from the clean 15-minute rate bars."""
    from barwise.operators.resample import resample_bars
    from barwise.sources.rates import bars_from_rates

    prepare(spark)
    bars = bars_from_rates(load(spark, data_dir, "rates")).dropDuplicates(["symbol", "ts"])
    return resample_bars(bars, 3600)


def hourly_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bid bars from ticks labelled by the full-horizon rule, counted per symbol and label."""
    hourly = resample(clean_ticks(spark, data_dir), 3600)
    series = with_positions(hourly)
    return (
        L.label_anchors(series, HORIZON, {"label": full_horizon_rule()}, rows=rows(spark))
        .groupBy("symbol", "label")
        .agg(F.count(F.lit(1)).alias("bars"))
    )
