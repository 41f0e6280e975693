WITH
-- @bars
,
-- @first_hits
, c AS (SELECT label, count(*) AS samples FROM first_touch GROUP BY label)
SELECT label, samples, (SELECT sum(samples) FROM c) / ((SELECT count(*) FROM c) * samples) AS weight FROM c
