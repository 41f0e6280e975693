WITH
-- @quotes
,
-- @tickets
,
-- @outcomes
SELECT * FROM outcomes
