-- Range/trend indicator and candle windows of 21 rows, the next 14 bars' last-touch label.
cand AS (
  SELECT *, CAST(CASE WHEN ha_low = ha_open THEN 1 ELSE 0 END AS DOUBLE) AS bull,
         CAST(CASE WHEN ha_high = ha_open THEN 1 ELSE 0 END AS DOUBLE) AS bear,
         CAST(CASE WHEN ha_low <> ha_open AND ha_high <> ha_open THEN 1 ELSE 0 END AS DOUBLE) AS neutral
  FROM ind
),
sw AS (
  SELECT symbol, ts, i, n, close, time,
         list([atr_7, atr_14, ema_12, ema_21]) OVER w AS x_tech,
         list([ha_close, ha_open, ha_high, ha_low, bull, bear, neutral]) OVER w AS x_candles
  FROM cand JOIN (SELECT symbol, i, time FROM s) USING (symbol, i)
  WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
),
lt_hits AS (
  SELECT a.symbol, a.i,
         coalesce(min(b.i - a.i) FILTER (WHERE b.low <= a.close - 0.0010::DOUBLE), 15) AS bs,
         coalesce(min(b.i - a.i) FILTER (WHERE b.high >= a.close + 0.0010::DOUBLE), 15) AS ss
  FROM s a JOIN s b ON b.symbol = a.symbol AND b.i BETWEEN a.i + 1 AND a.i + 14
  GROUP BY a.symbol, a.i
),
lt AS (
  SELECT h.symbol, h.i, CAST(coalesce(arg_max(x.a, x.k) FILTER (WHERE x.a IS NOT NULL), 2) AS INTEGER) AS label
  FROM lt_hits h JOIN (
      SELECT a.symbol, a.i, b.i - a.i AS k,
             CASE WHEN b.high > a.close + 0.0015::DOUBLE THEN (CASE WHEN b.i - a.i < hh.bs THEN 0 END)
                  WHEN b.low < a.close - 0.0015::DOUBLE THEN (CASE WHEN b.i - a.i < hh.ss THEN 1 END)
                  ELSE 2 END AS a
      FROM s a JOIN lt_hits hh ON hh.symbol = a.symbol AND hh.i = a.i
      JOIN s b ON b.symbol = a.symbol AND b.i BETWEEN a.i + 1 AND a.i + 14
  ) x ON x.symbol = h.symbol AND x.i = h.i
  GROUP BY h.symbol, h.i
)
