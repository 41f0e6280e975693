WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @sample_windows
SELECT sw.symbol, sw.ts, sw.x_tech AS x, lt.label
FROM sw JOIN lt USING (symbol, i)
WHERE sw.i > 20 AND sw.i + 15 <= sw.n AND NOT list_bool_or(list_transform(flatten(sw.x_tech), lambda v: v IS NULL))
