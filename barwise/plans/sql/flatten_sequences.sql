WITH
-- @bars
,
-- @windows21
SELECT symbol, ts, CAST(flatten(seq) AS FLOAT[]) AS flat FROM w21 WHERE i >= 20
