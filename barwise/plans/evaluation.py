"""Model evaluation jobs: stored probabilities against first-touch outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import argmax_class
from barwise.operators import metrics as M
from barwise.operators.orders import decide
from barwise.plans.common import rows
from barwise.plans.labels import rate_labels
from barwise.session import prepare
from barwise.sources.scores import latest_scores, with_class_probs
from barwise.sources.tables import load

KEY = ["symbol", "ts", "model"]


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null scoring per (symbol, ts, model) with p_buy, p_sell, p_hold."""
    prepare(spark)
    return with_class_probs(latest_scores(load(spark, data_dir, "model_scores")))


def scores_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's latest probabilities beside its first-touch label and argmax class."""
    scores = current_scores(spark, data_dir)
    labels = rate_labels(spark, data_dir)
    out = scores.join(labels, ["symbol", "ts"])
    return out.select(*KEY, "p_buy", "p_sell", "p_hold", "label", argmax_class("probs").alias("pred"))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class: support, precision, recall, F-score, and the 0.5-threshold pair."""
    return M.class_metrics(scores_with_labels(spark, data_dir), ["model"])


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean categorical cross-entropy of each model's probabilities."""
    return M.cross_entropy(scores_with_labels(spark, data_dir), ["model"])


def precision_recall_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted precision-recall score per model (lower is better)."""
    metrics = M.class_metrics(scores_with_labels(spark, data_dir), ["model"])
    return M.precision_recall_score(metrics, ["model"])


def max_losing_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of wrong buy/sell predictions per symbol and model."""
    return M.max_losing_streak(scores_with_labels(spark, data_dir), ["symbol", "model"], rows=rows(spark))


def model_report_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and symbol: rows, accuracy, cross-entropy and longest losing streak."""
    swl = scores_with_labels(spark, data_dir)
    agg = swl.groupBy("model", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(M.label_probability())).alias("loss"),
    )
    streak = M.max_losing_streak(swl, ["model", "symbol"], rows=rows(spark))
    return agg.join(streak, ["model", "symbol"]).select("model", "symbol", "rows", "accuracy", "loss", "streak")


def argmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every distinct stored scoring (first maximum wins)."""
    prepare(spark)
    scores = load(spark, data_dir, "model_scores").filter(F.col("probs").isNotNull())
    scores = scores.dropDuplicates(["symbol", "ts", "model", "scored_at"])
    return scores.select("symbol", "ts", "model", "scored_at", argmax_class("probs").alias("pred"))


def decide_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy / sell / none per bar and model from the latest probabilities (0.9 thresholds)."""
    scores = current_scores(spark, data_dir)
    return scores.select(*KEY, decide(F.col("p_buy"), F.col("p_sell")).alias("decision"))
