-- 21-row OHLC windows, oldest first.
w21 AS (
  SELECT symbol, ts, i, n, close,
         list([open, high, low, close]) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS seq
  FROM s
)
