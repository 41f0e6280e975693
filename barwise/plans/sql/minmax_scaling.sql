WITH
-- @bars
, c AS (SELECT *, CASE WHEN i < round(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM s),
st AS (
  SELECT symbol, min(open) AS lo_o, max(open) AS hi_o, min(high) AS lo_h, max(high) AS hi_h,
         min(low) AS lo_l, max(low) AS hi_l, min(close) AS lo_c, max(close) AS hi_c
  FROM c WHERE split = 'train' GROUP BY symbol
)
SELECT symbol, ts, split,
       CASE WHEN hi_o = lo_o THEN -1 ELSE -1 + (open - lo_o) / (hi_o - lo_o) * 2 END AS open_s,
       CASE WHEN hi_h = lo_h THEN -1 ELSE -1 + (high - lo_h) / (hi_h - lo_h) * 2 END AS high_s,
       CASE WHEN hi_l = lo_l THEN -1 ELSE -1 + (low - lo_l) / (hi_l - lo_l) * 2 END AS low_s,
       CASE WHEN hi_c = lo_c THEN -1 ELSE -1 + (close - lo_c) / (hi_c - lo_c) * 2 END AS close_s
FROM c JOIN st USING (symbol)
