WITH
-- @bars
,
-- @first_hits
SELECT f.symbol, f.label AS l1, t.label AS l2, l.label AS l3, count(*) AS bars
FROM full_horizon f JOIN first_touch t USING (symbol, i) JOIN last_touch l USING (symbol, i)
GROUP BY 1, 2, 3, 4
