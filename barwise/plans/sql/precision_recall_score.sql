WITH
-- @bars
,
-- @first_hits
,
-- @scores
, pr AS (
  SELECT model, c AS class,
         CASE WHEN count(*) FILTER (WHERE pred = c) = 0 THEN 0.0
              ELSE count(*) FILTER (WHERE pred = c AND label = c) / count(*) FILTER (WHERE pred = c) END AS p,
         CASE WHEN count(*) FILTER (WHERE label = c) = 0 THEN 0.0
              ELSE count(*) FILTER (WHERE pred = c AND label = c) / count(*) FILTER (WHERE label = c) END AS r
  FROM swl CROSS JOIN (SELECT unnest([0, 1, 2]) AS c) GROUP BY model, c
)
SELECT model, sum(CASE WHEN class = 2 THEN 1 - p + r ELSE 1 - 0.7 * p + 0.3 * r END) AS score
FROM pr GROUP BY model
