"""The quote stream: validation, de-duplication and derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tick_validity() -> Column:
    """Reason a tick is unusable, or null when bid and ask form a usable quote."""
    bid, ask = F.col("bid"), F.col("ask")
    return (
        F.when(bid.isNull() | ask.isNull(), F.lit("missing_quote"))
        .when((bid <= 0) | (ask <= 0), F.lit("non_positive_quote"))
        .when(bid > ask, F.lit("crossed_quote"))
    )


def is_valid_tick() -> Column:
    """True when bid and ask are present, positive and not crossed."""
    bid, ask = F.col("bid"), F.col("ask")
    return bid.isNotNull() & ask.isNotNull() & (bid > 0) & (ask > 0) & (bid <= ask)


def valid_ticks(ticks: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Usable quotes, each tick once.

    A resent tick is an identical copy of the row, so ``distinct`` over the
    needed columns removes it exactly; it plans as a hash aggregate that
    drops local copies before the shuffle.
    """
    valid = ticks.filter(is_valid_tick())
    return (valid.select(*cols) if cols else valid).distinct()


def with_mid_spread(ticks: DataFrame) -> DataFrame:
    """Add mid = (bid + ask) / 2 and spread = ask - bid."""
    return ticks.withColumns({
        "mid": (F.col("bid") + F.col("ask")) / 2,
        "spread": F.col("ask") - F.col("bid"),
    })


CLEAN_COLUMNS = ("tick_id", "symbol", "ts", "received_at", "bid", "ask", "volume", "mid", "spread")


def ingest_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean ticks (one row per tick_id, with mid and spread) and a quarantine
    of unusable quotes with their reason. Late ticks are kept."""
    tagged = ticks.withColumn("reason", tick_validity())
    clean = with_mid_spread(tagged.filter(F.col("reason").isNull()).drop("reason").distinct()).select(*CLEAN_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull()).distinct()
    return clean, quarantine


def valid_asks(ticks: DataFrame) -> DataFrame:
    """Ticks usable as an ask quote: ask present and positive, each tick once."""
    return (
        ticks.filter(F.col("ask").isNotNull() & (F.col("ask") > 0))
        .select("symbol", "ts", "tick_id", "ask")
        .distinct()
    )
