WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @sample_windows
SELECT sw.symbol, sw.ts, sw.x_tech, sw.x_candles, lt.label
FROM sw JOIN lt USING (symbol, i)
WHERE sw.i > 20 AND sw.i + 15 <= sw.n
  AND sw.time % 86400 > 6 * 3600 AND sw.time % 86400 < 21 * 3600
  AND NOT list_bool_or(list_transform(flatten(sw.x_tech), lambda v: v IS NULL))
  AND NOT list_bool_or(list_transform(flatten(sw.x_candles), lambda v: v IS NULL))
