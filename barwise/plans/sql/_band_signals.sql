-- Band signal candidates per bar and band (side null when none).
b AS (
  SELECT symbol, ts, i, high, low, close, ema_200,
         CASE WHEN i >= 9 THEN avg(close) OVER w10 + 2 * stddev_pop(close) OVER w10 END AS u10,
         CASE WHEN i >= 9 THEN avg(close) OVER w10 - 2 * stddev_pop(close) OVER w10 END AS l10,
         CASE WHEN i >= 19 THEN avg(close) OVER w20 + 2 * stddev_pop(close) OVER w20 END AS u20,
         CASE WHEN i >= 19 THEN avg(close) OVER w20 - 2 * stddev_pop(close) OVER w20 END AS l20
  FROM ind
  WINDOW w10 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
x AS (
  SELECT symbol, ts, 10 AS band, i,
         CASE WHEN high > u10 AND ema_200 > close THEN 'short' WHEN low < l10 AND ema_200 < close THEN 'long' END AS side
  FROM b
  UNION ALL
  SELECT symbol, ts, 20 AS band, i,
         CASE WHEN high > u20 AND ema_200 > close THEN 'short' WHEN low < l20 AND ema_200 < close THEN 'long' END AS side
  FROM b
)
