WITH RECURSIVE
-- @bars
,
-- @recurrences
, r AS (
  SELECT *,
         CASE WHEN i = 0 THEN ln(lead(open) OVER w / open) ELSE ln(open / lag(open) OVER w) END AS r_open,
         CASE WHEN i = 0 THEN ln(lead(high) OVER w / high) ELSE ln(high / lag(high) OVER w) END AS r_high,
         CASE WHEN i = 0 THEN ln(lead(low) OVER w / low) ELSE ln(low / lag(low) OVER w) END AS r_low,
         CASE WHEN i = 0 THEN ln(lead(close) OVER w / close) ELSE ln(close / lag(close) OVER w) END AS r_close
  FROM ind WINDOW w AS (PARTITION BY symbol ORDER BY i)
),
st AS (
  SELECT symbol, min(r_open) AS a1, max(r_open) AS b1, min(r_high) AS a2, max(r_high) AS b2,
         min(r_low) AS a3, max(r_low) AS b3, min(r_close) AS a4, max(r_close) AS b4
  FROM r GROUP BY symbol
),
sc AS (
  SELECT r.*,
         CASE WHEN b1 = a1 THEN -1.0 ELSE -1 + (r_open - a1) / (b1 - a1) * 2 END AS s1,
         CASE WHEN b2 = a2 THEN -1.0 ELSE -1 + (r_high - a2) / (b2 - a2) * 2 END AS s2,
         CASE WHEN b3 = a3 THEN -1.0 ELSE -1 + (r_low - a3) / (b3 - a3) * 2 END AS s3,
         CASE WHEN b4 = a4 THEN -1.0 ELSE -1 + (r_close - a4) / (b4 - a4) * 2 END AS s4
  FROM r JOIN st USING (symbol)
),
win AS (
  SELECT symbol, ts, i, n,
         list([s1, s2, s3, s4]) OVER w AS x_ohlc,
         list([atr_7, atr_14, atr_21, ema_21, ema_50, ema_90, ema_180]) OVER w AS x_tech
  FROM sc WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
),
fh AS (
  SELECT a.symbol, a.i,
         CAST(CASE WHEN max(b.high) > a.close + 0.0015::DOUBLE AND min(b.low) > a.close - 0.0010::DOUBLE THEN 0
                   WHEN min(b.low) < a.close - 0.0015::DOUBLE AND max(b.high) < a.close + 0.0010::DOUBLE THEN 1
                   ELSE 2 END AS INTEGER) AS label
  FROM s a JOIN s b ON b.symbol = a.symbol AND b.i BETWEEN a.i + 1 AND a.i + 14
  GROUP BY a.symbol, a.i, a.close
)
SELECT w.symbol, w.ts, w.x_ohlc, w.x_tech, fh.label
FROM win w JOIN fh USING (symbol, i) JOIN s USING (symbol, i)
WHERE w.i > 20 AND w.i + 15 <= w.n
  AND s.time % 86400 > 6 * 3600 AND s.time % 86400 < 21 * 3600
  AND NOT list_bool_or(list_transform(flatten(w.x_tech), lambda v: v IS NULL))
