WITH RECURSIVE
-- @bars
,
-- @recurrences
SELECT symbol, ts, tr, atr_7, atr_14, atr_21 FROM ind
