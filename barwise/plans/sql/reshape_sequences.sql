WITH
-- @bars
,
-- @windows21
SELECT symbol, ts, seq FROM w21 WHERE i >= 20
