WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @sample_windows
, w51 AS (
  SELECT symbol, ts, i, n,
         list([atr_7, atr_14, ema_12, ema_21]) OVER w AS x_tech,
         list([ha_close, ha_open, ha_high, ha_low, bull, bear, neutral]) OVER w AS x_candles
  FROM cand WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 50 PRECEDING AND CURRENT ROW)
),
scored AS (SELECT DISTINCT symbol, timezone('UTC', ts) AS ts FROM model_scores)
SELECT w.symbol, w.ts, w.x_tech, w.x_candles, lt.label
FROM w51 w JOIN scored USING (symbol, ts) JOIN lt USING (symbol, i)
WHERE w.i >= 50 AND w.i + 15 <= w.n
  AND NOT list_bool_or(list_transform(flatten(w.x_tech), lambda v: v IS NULL))
  AND NOT list_bool_or(list_transform(flatten(w.x_candles), lambda v: v IS NULL))
