"""The indicator table kept up to date from deliveries of bars.

A delivery changes each symbol from its earliest new bar on. Only these rows are
computed and written, as a folder of changes; they go on from the recurrence values
stored with the bars just before. A change holds all rows of a symbol from its first
one on, so a stored row is out of date if a later change of its symbol starts at or
before it. Readers need one start per change and symbol to tell, and shuffle no rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.indicators import KNOWN, OHLC, add_indicators, state_columns
from barwise.operators.series import LEN, POS, with_positions
from barwise.plans.common import rows
from barwise.plans.indicators import KEYS, TABLE_COLUMNS, table_specs
from barwise.session import prepare, setting
from barwise.sources.versions import finished_versions

BARS = (*KEYS, *OHLC)
# Days in which the bars before a change are looked for first; symbols that rested longer are looked up in the whole table.
NEAR_DAYS = 14


def stored_rows(spark: SparkSession, table: str, since: int | None = None, firsts: DataFrame | None = None) -> DataFrame | None:
    """Up-to-date rows of the table, or None before the first delivery.

    ``since`` (microseconds) leaves out earlier rows. ``firsts`` (symbol, _first)
    leaves out other symbols and what a symbol has before ``_first``.
    """
    changes = finished_versions(spark, table)
    if not changes:
        return None
    found = spark.read.parquet(table).filter(F.col("v") <= changes[-1])
    if since is not None:
        found = found.filter(F.col("ts") >= F.timestamp_micros(F.lit(since)))
    starts = found.groupBy("symbol", "v").agg(F.min("ts").alias("_start"))
    later = Window.partitionBy("symbol").orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, -1)
    ends = starts.select("symbol", "v", F.min("_start").over(later).alias("_end"))
    current = F.col("_end").isNull() | (F.col("ts") < F.col("_end"))
    if firsts is not None:
        ends, current = ends.join(firsts, "symbol"), current & (F.col("ts") >= F.col("_first"))
    return found.join(ends, ["symbol", "v"]).filter(current).drop("v", "_end", "_first")


def indicator_rows(spark: SparkSession, table: str) -> DataFrame:
    """The indicator table as of the last delivery, with the date of the delivery that last changed each row."""
    return stored_rows(spark, table).select(*KEYS, *TABLE_COLUMNS, "changed_on")


def _near_rows(spark: SparkSession, table: str, bars: DataFrame) -> DataFrame | None:
    """Stored rows of the symbols in ``bars``, each from ``NEAR_DAYS`` before its first bar on, or None without bars."""
    firsts = bars.groupBy("symbol").agg((F.min("ts") - F.make_dt_interval(F.lit(NEAR_DAYS))).alias("_first"))
    earliest = firsts.agg(F.min(F.unix_micros("_first"))).first()[0]
    return None if earliest is None else stored_rows(spark, table, earliest, firsts)


def _last_before(stored: DataFrame, starts: DataFrame, count: int) -> DataFrame:
    """The last ``count`` stored rows of each symbol before its ``_first`` position, or before its start if that is null."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    earlier = stored.join(starts, "symbol").filter((F.col("ts") < F.col("_start")) & F.coalesce(F.col(POS) < F.col("_first"), F.lit(True)))
    return earlier.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") <= count)


def apply_delivery(spark: SparkSession, table: str, bars: DataFrame, delivered_on: date) -> None:
    """Add delivered bars (symbol, ts, open, high, low, close) to the indicator table at ``table``.

    Late bars correct all later rows of their symbol. Bars that the table already
    has are passed over, so applying a delivery again writes nothing. Deliveries
    come in the order of their dates. Bars without a symbol, time or price are left out.
    """
    prepare(spark)
    specs = table_specs()
    state = state_columns(specs)
    count = max(s.back for s in specs) + 1
    changes = finished_versions(spark, table)
    kept = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist())
        return df

    try:
        fresh = keep(bars.select(*BARS).dropna().dropDuplicates(list(KEYS)))
        if changes:
            near = _near_rows(spark, table, fresh)
            if near is None:
                return
            near = keep(near.select(*BARS, POS, *state))
            fresh = keep(fresh.join(near.select(*KEYS), list(KEYS), "left_anti"))
        starts = fresh.groupBy("symbol").agg(F.min("ts").alias("_start"), F.count("*").alias("_rows"))
        changed = fresh.select(*BARS, F.lit(False).alias(KNOWN), F.lit(None).cast("int").alias("_at"),
                               *[F.lit(None).cast("double").alias(c) for c in state])

        known, rested = F.col("ts") < F.col("_start"), F.lit(False)
        place = F.when(known, F.col(POS))
        if changes:
            starts = starts.join(near.select(*KEYS, POS), "symbol", "left").groupBy("symbol", "_start", "_rows").agg(
                F.min(place).alias("_first"), (F.max(place) - count + 1).alias("_from"), F.count_if(~known).alias("_later"))
            starts = starts.withColumn("_rows", F.col("_rows") + F.col("_later"))
            rested = F.col("_from").isNull() | (F.col("_first") > F.greatest("_from", F.lit(0)))
        longest, incomplete = starts.agg(F.max("_rows"), F.count_if(rested)).first()
        if longest is None:
            return
        if changes:
            stored = near.join(starts, "symbol").filter(~known | (F.col(POS) >= F.col("_from")))
            columns = [*BARS, known.alias(KNOWN), place.alias("_at"), *state]
            changed = changed.unionByName(stored.select(*columns))
            if incomplete:
                changed = changed.unionByName(_last_before(stored_rows(spark, table), starts.filter(rested), count).select(*columns))
        short = longest + count <= rows(spark)
        if short:
            number = F.row_number().over(Window.partitionBy("symbol").orderBy("ts")) - 1
            series = changed.withColumns({POS: number + F.coalesce(F.min("_at").over(Window.partitionBy("symbol")), F.lit(0))})
        else:
            changed = keep(changed)
            passed = changed.groupBy("symbol").agg(F.coalesce(F.min("_at"), F.lit(0)).alias("_passed"))
            series = with_positions(changed).join(passed, "symbol").withColumns(
                {POS: F.col(POS) + F.col("_passed"), LEN: F.col(LEN) + F.col("_passed")})
        found = add_indicators(series, specs, rows=rows(spark), resume=True, short=short).filter(~F.col(KNOWN))
        found = found.select(*BARS, POS, *TABLE_COLUMNS, *state, F.lit(delivered_on).alias("changed_on")).sortWithinPartitions(*KEYS)
        # Times of this type have statistics, by which later deliveries pass over the files of older bars.
        with setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
            found.write.mode("overwrite").parquet(f"{table}/v={changes[-1] + 1 if changes else 0}")
    finally:
        for df in kept:
            df.unpersist()
