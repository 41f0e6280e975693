WITH
-- @quotes
,
-- @tickets
SELECT * FROM tickets
