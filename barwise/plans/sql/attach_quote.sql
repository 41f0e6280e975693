WITH
-- @quotes
, k AS (SELECT DISTINCT symbol, timezone('UTC', ts) AS ts, model FROM model_scores),
m AS (
  SELECT k.symbol, k.ts, k.model, arg_max(q.ts, (q.ts, q.tick_id)) AS quote_ts, arg_max(q.ask, (q.ts, q.tick_id)) AS ask
  FROM k LEFT JOIN q ON q.symbol = k.symbol AND q.ts <= k.ts + INTERVAL 15 MINUTES
  GROUP BY 1, 2, 3
)
SELECT * FROM m
