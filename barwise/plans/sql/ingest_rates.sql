SELECT DISTINCT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume, spread
FROM rates
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= least(open, close) AND high >= greatest(open, close)
