WITH
-- @ticks
,
hb AS (
  SELECT symbol, (epoch_us(ts) // 3600000000) AS hour,
         first(bid ORDER BY ts DESC, tick_id DESC) AS close, max(bid) AS high, min(bid) AS low
  FROM vt GROUP BY 1, 2
),
s AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY hour) - 1 AS i,
         count(*) OVER (PARTITION BY symbol) AS n FROM hb
),
lab AS (
  SELECT a.symbol,
         CASE WHEN max(b.high) > a.close + 0.0015::DOUBLE AND min(b.low) > a.close - 0.0010::DOUBLE THEN 0
              WHEN min(b.low) < a.close - 0.0015::DOUBLE AND max(b.high) < a.close + 0.0010::DOUBLE THEN 1
              ELSE 2 END AS label
  FROM s a JOIN s b ON b.symbol = a.symbol AND b.i BETWEEN a.i + 1 AND a.i + 15
  WHERE a.i + 15 <= a.n - 1
  GROUP BY a.symbol, a.i, a.close
)
SELECT symbol, CAST(label AS INTEGER) AS label, count(*) AS bars FROM lab GROUP BY 1, 2
