WITH
-- @bars
,
-- @first_hits
,
-- @windows21
SELECT w.symbol, w.ts,
       list_transform(w.seq, lambda r: list_transform(r, lambda v: v + (1.5 - list_max(flatten(w.seq))))) AS seq,
       f.label
FROM w21 w LEFT JOIN first_touch f ON f.symbol = w.symbol AND f.i = w.i
WHERE w.i >= 20
