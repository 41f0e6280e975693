"""Model score logs: class probabilities per bar, possibly re-scored later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("symbol", "ts", "model")


def latest_scores(scores: DataFrame, require_three: bool = False) -> DataFrame:
    """One row per (symbol, ts, model): the scoring with the greatest ``scored_at``.

    Rows with null ``probs`` (and, with ``require_three``, of another length)
    are ignored; exact repeats collapse. A partial aggregate, so each task
    reduces its rows before the shuffle.
    """
    ok = F.col("probs").isNotNull()
    if require_three:
        ok = ok & (F.size("probs") == 3)
    return (
        scores.filter(ok)
        .groupBy(*KEY)
        .agg(F.max_by(F.struct("probs", "scored_at"), "scored_at").alias("_s"))
        .select(*KEY, F.col("_s.probs").alias("probs"), F.col("_s.scored_at").alias("scored_at"))
    )


def with_class_probs(scores: DataFrame) -> DataFrame:
    """Split ``probs`` into p_buy, p_sell, p_hold (elements one to three; null
    where the array is shorter)."""
    p = F.col("probs")
    return scores.withColumns({
        "p_buy": F.try_element_at(p, F.lit(1)), "p_sell": F.try_element_at(p, F.lit(2)),
        "p_hold": F.try_element_at(p, F.lit(3)),
    })
