WITH
-- @bars
,
-- @first_hits
,
-- @scores
SELECT * FROM swl
