WITH
-- @bars
,
-- @first_hits
,
-- @scores
,
-- @streaks
SELECT symbol, model, streak FROM streaks
