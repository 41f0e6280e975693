-- Longest run of misses among non-hold predictions, holds skipped.
acted AS (
  SELECT symbol, model, ts, pred = label AS hit,
         sum(CASE WHEN pred = label THEN 1 ELSE 0 END) OVER (PARTITION BY symbol, model ORDER BY ts) AS run
  FROM swl WHERE pred <> 2
),
streaks AS (
  SELECT k.symbol, k.model, CAST(coalesce(max(r.misses), 0) AS INTEGER) AS streak
  FROM (SELECT DISTINCT symbol, model FROM swl) k
  LEFT JOIN (SELECT symbol, model, run, count(*) AS misses FROM acted WHERE NOT hit GROUP BY 1, 2, 3) r
    ON r.symbol = k.symbol AND r.model = k.model
  GROUP BY 1, 2
)
