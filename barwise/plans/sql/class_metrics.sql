WITH
-- @bars
,
-- @first_hits
,
-- @scores
, c AS (SELECT unnest([0, 1, 2]) AS class),
m AS (SELECT DISTINCT model FROM swl),
agg AS (
  SELECT m.model, c.class,
         count(*) FILTER (WHERE s.label = c.class) AS support,
         count(*) FILTER (WHERE s.pred = c.class) AS npred,
         count(*) FILTER (WHERE s.pred = c.class AND s.label = c.class) AS hit,
         count(*) FILTER (WHERE [s.p_buy, s.p_sell, s.p_hold][c.class + 1] > 0.5) AS nhalf,
         count(*) FILTER (WHERE [s.p_buy, s.p_sell, s.p_hold][c.class + 1] > 0.5 AND s.label = c.class) AS halfhit
  FROM m CROSS JOIN c JOIN swl s ON s.model = m.model
  GROUP BY 1, 2
),
pr AS (
  SELECT model, class, support,
         CASE WHEN npred = 0 THEN 0.0 ELSE hit / npred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE hit / support END AS recall,
         CASE WHEN nhalf = 0 THEN 0.0 ELSE halfhit / nhalf END AS precision_half,
         CASE WHEN support = 0 THEN 0.0 ELSE halfhit / support END AS recall_half
  FROM agg
)
SELECT model, class, support, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       precision_half, recall_half
FROM pr
