"""Backtests: what order tickets came to, followed on the quote stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.asof import asof_quotes
from barwise.operators.drawdown import deepest_fall
from barwise.operators.passage import trade_exits
from barwise.plans.orders import bar_close, order_tickets, scored_decisions
from barwise.session import materialize
from barwise.sources.tables import load
from barwise.sources.ticks import is_valid_tick, valid_asks


def follow_tickets(tickets: DataFrame, ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Outcome ('win', 'loss' or 'open'), exit and profit of each ticket, in the symbol's quote currency.

    A ticket enters at its bar's close and ends with the first valid quote that
    hits its stop or passes its target. Profit is null for an open ticket and
    for a symbol that ``instruments`` lacks.
    """
    exits = trade_exits(tickets.withColumn("entry", bar_close("ts")), ticks.filter(is_valid_tick()), "entry")
    gain = F.when(F.col("side") == "buy", F.col("exit.price") - F.col("price")).otherwise(F.col("price") - F.col("exit.price"))
    sizes = instruments.groupBy("symbol").agg(F.max("contract_size").alias("contract_size"))
    return exits.join(sizes, "symbol", "left").select(
        "symbol", "ts", "model", "side", "price",
        F.when(F.col("exit").isNull(), "open").when(F.col("exit.won"), "win").otherwise("loss").alias("outcome"),
        F.col("exit.ts").alias("exit_ts"), F.col("exit.price").alias("exit_price"),
        (gain * F.col("volume") * F.col("contract_size")).alias("profit"))


def ticket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win, loss or still open: each order ticket followed on the quotes after its entry, with its profit."""
    ticks = load(spark, data_dir, "ticks")
    tickets = materialize(order_tickets(scored_decisions(spark, data_dir), valid_asks(ticks)))
    return follow_tickets(tickets, ticks, load(spark, data_dir, "instruments"))


def report(outcomes: DataFrame) -> DataFrame:
    """Per model and symbol: closed, open and won tickets, win rate, profit and deepest fall of the running profit.

    Without closed tickets, profit and fall are 0; for a symbol of unknown contract size they are null.
    """
    closed = F.col("outcome") != "open"
    counts = outcomes.groupBy("model", "symbol").agg(
        F.count_if(closed).alias("trades"), F.count_if(~closed).alias("open_trades"), F.count_if(F.col("outcome") == "win").alias("wins"))
    falls = deepest_fall(outcomes, ["model", "symbol"], "exit_ts", "profit")
    amount = lambda name: F.when(F.col("trades") == 0, 0.0).otherwise(F.col(name))
    return counts.join(falls, ["model", "symbol"], "left").select(
        "model", "symbol", "trades", "open_trades", "wins", F.try_divide("wins", "trades").alias("win_rate"),
        amount("total").alias("profit"), amount("fall").alias("max_drawdown"))


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model's order tickets would have earned per symbol, and their deepest loss on the way."""
    return report(materialize(ticket_outcomes(spark, data_dir)))


def in_account_currency(outcomes: DataFrame, ticks: DataFrame, instruments: DataFrame, account: str = "USD") -> DataFrame:
    """Closed tickets with ``gain``: their profit in the account's currency at the time of their exit.

    The latest valid quote of a pair that sells the profit's currency for the
    account's is used, else that of a pair the other way round. Without either,
    or without the ticket's symbol in ``instruments``, the gain is null.
    """
    pairs = instruments.select("symbol", "base", "quote").distinct()
    closed = outcomes.filter(F.col("outcome") != "open").join(pairs.select("symbol", F.col("quote").alias("currency")), "symbol", "left")
    quotes = ticks.filter(is_valid_tick()).join(pairs, "symbol")
    selling = quotes.filter(F.col("quote") == account).select(F.col("base").alias("currency"), "ts", "tick_id", "bid")
    buying = quotes.filter(F.col("base") == account).select(F.col("quote").alias("currency"), "ts", "tick_id", "ask")
    sold = materialize(asof_quotes(materialize(closed), selling, "exit_ts", "bid", by="currency").drop("quote_ts"))
    priced = asof_quotes(sold, buying, "exit_ts", "ask", by="currency")
    gain = F.when(F.col("currency") == account, F.col("profit")).otherwise(
        F.coalesce(F.col("profit") * F.col("bid"), F.col("profit") / F.col("ask")))
    return priced.select(*outcomes.columns, gain.alias("gain"))


def daily_balance(gains: DataFrame) -> DataFrame:
    """Per model and UTC day with an exit: tickets with and without a gain, their sum, and the running balance."""
    days = gains.groupBy("model", F.to_date("exit_ts").alias("date")).agg(
        F.count("gain").alias("trades"), F.count_if(F.col("gain").isNull()).alias("unconverted"),
        F.coalesce(F.sum("gain"), F.lit(0.0)).alias("profit"))
    so_far = Window.partitionBy("model").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.withColumn("balance", F.sum("profit").over(so_far))


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How one dollar account would have grown day by day with each model's tickets over all symbols."""
    outcomes = ticket_outcomes(spark, data_dir)
    return daily_balance(in_account_currency(outcomes, load(spark, data_dir, "ticks"), load(spark, data_dir, "instruments")))
