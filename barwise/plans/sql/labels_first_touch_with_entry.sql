WITH
-- @bars
,
-- First-hit positions from the entry bar on (16 when never), by brute-force self-join.
hits AS (
  SELECT a.symbol, a.ts,
         coalesce(min(b.i - a.i) FILTER (WHERE b.high > a.close + 0.0015::DOUBLE), 16) AS bt,
         coalesce(min(b.i - a.i) FILTER (WHERE b.low <= a.close - 0.0010::DOUBLE), 16) AS bs,
         coalesce(min(b.i - a.i) FILTER (WHERE b.low < a.close - 0.0015::DOUBLE), 16) AS st,
         coalesce(min(b.i - a.i) FILTER (WHERE b.high >= a.close + 0.0010::DOUBLE), 16) AS ss
  FROM s a JOIN s b ON b.symbol = a.symbol AND b.i BETWEEN a.i AND a.i + 15
  WHERE a.i + 15 <= a.n - 1
  GROUP BY a.symbol, a.ts
)
SELECT symbol, ts, CAST(CASE WHEN st < ss AND st <= bt THEN 1 WHEN bt < bs THEN 0 ELSE 2 END AS INTEGER) AS label
FROM hits
