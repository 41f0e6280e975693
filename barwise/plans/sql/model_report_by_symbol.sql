WITH
-- @bars
,
-- @first_hits
,
-- @scores
,
-- @streaks
SELECT a.model, a.symbol, a.rows, a.accuracy, a.loss, s.streak
FROM (
  SELECT model, symbol, count(*) AS rows, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg(-ln(least(greatest([p_buy, p_sell, p_hold][label + 1], 1e-7), 1 - 1e-7))) AS loss
  FROM swl GROUP BY 1, 2
) a JOIN streaks s USING (symbol, model)
