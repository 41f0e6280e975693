"""Orders held back because an economic release on one of their currencies is near."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.asof import asof_quotes
from barwise.plans.orders import bar_close, scored_order_tickets
from barwise.session import job_dir, materialize, prepare
from barwise.sources.tables import load

CHECKED_COLUMNS = ("symbol", "ts", "model", "side", "price", "release_ts", "currency", "held")


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Releases (currency, release_ts) from CSV files with a header; times are UTC.

    An unreadable line stops the job: leaving it out could let an order through.
    """
    prepare(spark)
    return spark.read.schema("currency string, release_ts timestamp").option("mode", "FAILFAST").csv(path, header=True)


def nearest_releases(events: DataFrame, releases: DataFrame, at: str, by: str = "symbol") -> DataFrame:
    """Add ``release_ts`` and ``currency`` of the release nearest to each event, before or after it.

    ``releases`` holds ``by``, release_ts and currency. Of two equally near ones the
    earlier counts, of two at once the first currency. Each release is nearest from
    just after the middle between it and the one before, so the latest such moment at
    or before an event names its release. Both are null where ``by`` has no release.
    """
    single = releases.filter(F.col("release_ts").isNotNull()).groupBy(by, "release_ts").agg(F.min("currency").alias("currency"))
    micros = F.unix_micros("release_ts")
    before = F.lag(micros).over(Window.partitionBy(by).orderBy("release_ts"))
    always = F.lit("0001-01-01 00:00:00").cast("timestamp")
    reach = single.withColumn("ts", F.coalesce(F.timestamp_micros(F.floor(before + (micros - before) / 2) + 1), always))
    nearest = reach.select(by, "ts", F.lit(0).alias("tick_id"), F.struct("release_ts", "currency").alias("_nearest"))
    return asof_quotes(events, nearest, at, "_nearest", by=by).select(*events.columns, "_nearest.release_ts", "_nearest.currency")


def check_news(tickets: DataFrame, calendar: DataFrame, instruments: DataFrame, minutes: int = 30) -> DataFrame:
    """Tickets with the nearest release on either of their currencies; ``held`` if it is at most ``minutes`` away.

    Tickets of a symbol that ``instruments`` lacks are held, as nobody can tell what moves it.
    """
    currencies = instruments.select("symbol", F.explode(F.array("base", "quote")).alias("currency")).distinct()
    events = tickets.join(instruments.select("symbol", F.lit(True).alias("_listed")).distinct(), "symbol", "left").withColumn("_at", bar_close("ts"))
    near = nearest_releases(events, calendar.join(currencies, "currency"), "_at")
    away = F.abs(F.unix_micros("release_ts") - F.unix_micros("_at"))
    held = F.col("_listed").isNull() | F.coalesce(away <= minutes * 60_000_000, F.lit(False))
    return near.withColumn("held", held).select(*CHECKED_COLUMNS)


def news_checked_orders(spark: SparkSession, data_dir: str, calendar_path: str, out_dir: str | None = None) -> DataFrame:
    """Order tickets checked against the release calendar at ``calendar_path``.

    Those free to go are written to an orders table, the others to a table of held
    orders; a re-run replaces both. Returns all of them.
    """
    prepare(spark)
    base = out_dir or job_dir(spark, "news_checked_orders")
    checked = materialize(check_news(scored_order_tickets(spark, data_dir), read_calendar(spark, calendar_path), load(spark, data_dir, "instruments")))
    checked.filter(~F.col("held")).write.mode("overwrite").parquet(f"{base}/orders")
    checked.filter("held").write.mode("overwrite").parquet(f"{base}/held")
    return spark.read.parquet(f"{base}/orders", f"{base}/held")
