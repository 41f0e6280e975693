"""Orders near economic releases, against a plain search; tickets and releases are made up."""

import random
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError

from barwise.plans.news import check_news, read_calendar

T0 = datetime(2025, 1, 6)


def test_held_tickets_equal_a_plain_search(spark):
    chance = random.Random(3)
    releases = [(c, T0 + timedelta(minutes=15 * chance.randrange(300))) for c in ("EUR", "USD", "JPY", "eur") for _ in range(12)]
    releases += [releases[0], ("EUR", T0), ("USD", T0), ("CHF", None)]
    pairs = {"EURUSD": ("EUR", "USD"), "USDJPY": ("USD", "JPY"), "NOKSEK": ("NOK", "SEK")}
    tickets = [(s, T0 + timedelta(minutes=15 * k), "m", "buy", 1.0) for s in (*pairs, "OTHER") for k in range(-5, 320)]
    got = check_news(spark.createDataFrame(tickets, "symbol string, ts timestamp, model string, side string, price double"),
                     spark.createDataFrame(releases, "currency string, release_ts timestamp"),
                     spark.createDataFrame([(s, *p) for s, p in pairs.items()] * 2, "symbol string, base string, quote string")).collect()
    assert len(got) == len(tickets)
    for row in got:
        at = row.ts + timedelta(minutes=15)
        near = min(((abs(ts - at), ts, c) for c, ts in releases if ts and c in pairs.get(row.symbol, ())), default=(None, None, None))
        assert (row.release_ts, row.currency) == near[1:], row
        assert row.held == (row.symbol == "OTHER" or near[0] is not None and near[0] <= timedelta(minutes=30))


def test_unreadable_release_stops_the_job(spark, tmp_path):
    (tmp_path / "calendar.csv").write_text("currency,release_ts\nEUR,2025-01-06 13:30:00\nUSD,soon\n")
    with pytest.raises(Py4JJavaError, match="soon"):
        read_calendar(spark, str(tmp_path)).collect()
