"""The indicator table after deliveries of bars against one run over all of them."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwise.operators.indicators import add_indicators
from barwise.operators.series import with_positions
from barwise.plans import deliveries
from barwise.plans.deliveries import apply_delivery, indicator_rows
from barwise.plans.indicators import KEYS, TABLE_COLUMNS, table_specs
from barwise.sources.versions import finished_versions
from tests.bars import BAR_SCHEMA

DAYS = [date(2025, 1, 6), date(2025, 1, 13), date(2025, 3, 3)]


def _made_up_bars(spark):
    """A random walk for two symbols, each bar with the number of its delivery; B rests for weeks, C comes last."""
    chance, rows = random.Random(5), []
    for symbol, counts in (("A", (230, 40, 30)), ("B", (60, 0, 20)), ("C", (0, 0, 3))):
        price = 1.0
        for delivery, count in enumerate(counts):
            for k in range(count):
                close = price + chance.uniform(-0.01, 0.01)
                late = symbol == "A" and delivery == 0 and k in (25, 215)
                rows.append((symbol, datetime(DAYS[delivery].year, DAYS[delivery].month, DAYS[delivery].day) + timedelta(minutes=15 * k),
                             price, max(price, close) + 0.001, min(price, close) - 0.002, close, delivery + late))
                price = close
    return spark.createDataFrame(rows, f"{BAR_SCHEMA}, delivery int")


@pytest.mark.parametrize("block", [None, "37"])
def test_deliveries_equal_one_run(spark, tmp_path, block):
    if block:
        spark.conf.set("barwise.block.rows", block)
    try:
        bars, table = _made_up_bars(spark).persist(), str(tmp_path / "indicators")
        for delivery, day in enumerate(DAYS):
            apply_delivery(spark, table, bars.filter(F.col("delivery") == delivery), day)
        got = {(r.symbol, r.ts): r for r in indicator_rows(spark, table).collect()}
        want = add_indicators(with_positions(bars), table_specs()).select(*KEYS, *TABLE_COLUMNS, "delivery").collect()
        assert len(got) == len(want)
        latest = {}
        for row in sorted(want, key=lambda r: (r.symbol, r.ts)):
            found = got[row.symbol, row.ts]
            for c in TABLE_COLUMNS:
                assert found[c] == (row[c] if row[c] is None or not block else pytest.approx(row[c], abs=1e-9)), (row.symbol, row.ts, c)
            latest[row.symbol] = max(latest.get(row.symbol, 0), row.delivery)
            assert found.changed_on == DAYS[latest[row.symbol]]
    finally:
        spark.conf.unset("barwise.block.rows")


def test_delivery_applied_again_writes_nothing(spark, tmp_path):
    bars, table = _made_up_bars(spark), str(tmp_path / "indicators")
    apply_delivery(spark, table, bars.filter("delivery = 0"), DAYS[0])
    for again in (bars.filter("delivery = 0"), bars.limit(0), bars.limit(1).withColumn("close", F.lit(None).cast("double"))):
        apply_delivery(spark, table, again, DAYS[1])
    assert finished_versions(spark, table) == [0]


def test_delivery_looks_up_stored_rows_once(spark, tmp_path, monkeypatch):
    """A made-up second delivery repeats the first with other prices and adds late bars, twice each, and bars that lack a value."""
    bars, table, calls = _made_up_bars(spark).filter("symbol = 'A'").persist(), str(tmp_path / "indicators"), []
    apply_delivery(spark, table, bars.filter("delivery = 0"), DAYS[0])
    stored = deliveries.stored_rows
    monkeypatch.setattr(deliveries, "stored_rows", lambda *args: calls.append(args) or stored(*args))
    late = bars.filter("delivery = 1")
    broken = late.withColumn("ts", F.col("ts") + F.expr("INTERVAL 1 SECOND"))
    other = bars.filter("delivery = 0").withColumn("close", F.col("close") + 1)
    apply_delivery(spark, table, late.union(late).union(other).union(broken.withColumn("symbol", F.lit(None).cast("string"))).union(
        broken.withColumn("low", F.lit(None).cast("double"))), DAYS[1])
    assert len(calls) == 1
    got = indicator_rows(spark, table).select(*KEYS, *TABLE_COLUMNS)
    want = add_indicators(with_positions(bars.filter("delivery < 2")), table_specs()).select(*KEYS, *TABLE_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == sorted(map(tuple, want.collect()), key=lambda r: r[1])
    for file in Path(table).glob("v=*/*.parquet"):
        # Readers pass over files of older bars by the range of their times.
        parts = pq.ParquetFile(file).metadata
        assert all(parts.row_group(k).column(1).is_stats_set for k in range(parts.num_row_groups))
