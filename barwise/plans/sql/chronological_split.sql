WITH
-- @bars
, c AS (SELECT *, round(0.8 * n) AS t FROM s)
SELECT symbol, ts, i AS j,
       CASE WHEN i < floor(t * 0.9) THEN 'train' WHEN i < t THEN 'validation'
            WHEN i < t + round((n - t) * 0.6) THEN 'evaluation' ELSE 'holdout' END AS split
FROM c
