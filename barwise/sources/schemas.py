"""Explicit schemas of the input tables; nothing is inferred at read time."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TICKS = StructType([
    StructField("tick_id", LongType()),
    StructField("symbol", StringType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("bid", DoubleType()),
    StructField("ask", DoubleType()),
    StructField("volume", DoubleType()),
])

RATES = StructType([
    StructField("symbol", StringType()),
    StructField("time", LongType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("tick_volume", LongType()),
    StructField("spread", IntegerType()),
    StructField("real_volume", LongType()),
])

BAR_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

MODEL_SCORES = StructType([
    StructField("symbol", StringType()),
    StructField("ts", TimestampType()),
    StructField("model", StringType()),
    StructField("probs", ArrayType(DoubleType())),
    StructField("scored_at", TimestampType()),
])

FILLS = StructType([
    StructField("fill_id", LongType()),
    StructField("symbol", StringType()),
    StructField("side", StringType()),
    StructField("captured_at", TimestampType()),
    StructField("text", StringType()),
])

INSTRUMENTS = StructType([
    StructField("symbol", StringType()),
    StructField("base", StringType()),
    StructField("quote", StringType()),
    StructField("digits", IntegerType()),
    StructField("point", DoubleType()),
    StructField("avg_spread", DoubleType()),
    StructField("contract_size", DoubleType()),
])

BARRIER_SETTINGS = StructType([
    StructField("setting", StringType()),
    StructField("sl", DoubleType()),
    StructField("tp", DoubleType()),
    StructField("look_forward", IntegerType()),
    StructField("look_back", IntegerType()),
])

TABLES = {
    "ticks": TICKS,
    "rates": RATES,
    "bar_lines": BAR_LINES,
    "model_scores": MODEL_SCORES,
    "fills": FILLS,
    "instruments": INSTRUMENTS,
    "barrier_settings": BARRIER_SETTINGS,
}
