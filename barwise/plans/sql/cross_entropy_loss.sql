WITH
-- @bars
,
-- @first_hits
,
-- @scores
SELECT model, count(*) AS rows,
       avg(-ln(least(greatest([p_buy, p_sell, p_hold][label + 1], 1e-7), 1 - 1e-7))) AS loss
FROM swl GROUP BY model
