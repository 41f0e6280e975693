WITH
-- @bars
,
-- @first_hits
SELECT symbol, ts, label FROM first_touch
