WITH
-- @ticks
,
b AS (
  SELECT DISTINCT symbol, make_timestamp(time * 1000000) AS ts, open, high, low, close, tick_volume
  FROM rates WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
),
t AS (
  SELECT symbol, make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS ts,
         first(bid ORDER BY ts, tick_id) AS open, max(bid) AS high, min(bid) AS low,
         first(bid ORDER BY ts DESC, tick_id DESC) AS close, count(*) AS tick_volume
  FROM vt GROUP BY 1, 2
)
SELECT *, 'rates' AS source FROM b
UNION ALL
SELECT *, 'ticks' FROM t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = t.symbol AND b.ts = t.ts)
  AND t.ts BETWEEN (SELECT min(b.ts) FROM b WHERE b.symbol = t.symbol) AND (SELECT max(b.ts) FROM b WHERE b.symbol = t.symbol)
