WITH b AS (
  SELECT DISTINCT symbol, time, open, high, low, close, tick_volume FROM rates
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
)
SELECT symbol, make_timestamp((time // 3600) * 3600 * 1000000) AS ts,
       first(open ORDER BY time) AS open, max(high) AS high, min(low) AS low,
       first(close ORDER BY time DESC) AS close, count(*) AS bars, sum(tick_volume)::BIGINT AS tick_volume
FROM b GROUP BY 1, 2
