WITH RECURSIVE
-- @bars
,
-- @recurrences
, r AS (
  SELECT symbol, i, n, ts, ha_close, ha_open, ha_high, ha_low,
         CAST(CASE WHEN ha_low = ha_open THEN 1 ELSE 0 END AS DOUBLE) AS bull,
         CAST(CASE WHEN ha_high = ha_open THEN 1 ELSE 0 END AS DOUBLE) AS bear,
         CAST(CASE WHEN ha_low <> ha_open AND ha_high <> ha_open THEN 1 ELSE 0 END AS DOUBLE) AS neutral,
         ln(atr_7 / lag(atr_7) OVER w) AS r1, ln(atr_14 / lag(atr_14) OVER w) AS r2,
         ln(ema_12 / lag(ema_12) OVER w) AS r3, ln(ema_21 / lag(ema_21) OVER w) AS r4
  FROM ind WINDOW w AS (PARTITION BY symbol ORDER BY i)
),
st AS (
  SELECT symbol, min(r1) AS a1, max(r1) AS b1, min(r2) AS a2, max(r2) AS b2,
         min(r3) AS a3, max(r3) AS b3, min(r4) AS a4, max(r4) AS b4
  FROM r GROUP BY symbol
),
sc AS (
  SELECT r.*,
         CASE WHEN b1 = a1 THEN -1.0 ELSE -1 + (r1 - a1) / (b1 - a1) * 2 END AS s1,
         CASE WHEN b2 = a2 THEN -1.0 ELSE -1 + (r2 - a2) / (b2 - a2) * 2 END AS s2,
         CASE WHEN b3 = a3 THEN -1.0 ELSE -1 + (r3 - a3) / (b3 - a3) * 2 END AS s3,
         CASE WHEN b4 = a4 THEN -1.0 ELSE -1 + (r4 - a4) / (b4 - a4) * 2 END AS s4
  FROM r JOIN st USING (symbol)
),
last21 AS (
  SELECT symbol, max(ts) AS ts,
         list([s1, s2, s3, s4] ORDER BY i) AS x1,
         list([ha_close, ha_open, ha_high, ha_low, bull, bear, neutral] ORDER BY i) AS x2
  FROM sc WHERE i >= n - 21 GROUP BY symbol
)
SELECT symbol, ts, x1, x2 FROM last21
WHERE len(x1) = 21 AND NOT list_bool_or(list_transform(flatten(x1), lambda v: v IS NULL))
