WITH
-- @bars
,
-- @first_hits
SELECT symbol, ts, label,
       [CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END,
        CASE WHEN label = 2 THEN 1.0 ELSE 0.0 END]::FLOAT[] AS onehot
FROM first_touch
