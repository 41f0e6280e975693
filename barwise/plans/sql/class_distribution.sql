WITH
-- @bars
,
-- @first_hits
SELECT label, count(*) AS samples FROM first_touch GROUP BY label ORDER BY samples DESC, label
