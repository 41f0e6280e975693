WITH
-- @bars
SELECT symbol, ts, seq FROM (
  SELECT symbol, ts, i,
         list([open, high, low, close]) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS seq
  FROM s
) WHERE i >= 30
