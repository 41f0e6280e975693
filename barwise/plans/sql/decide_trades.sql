WITH sc AS (
  SELECT symbol, timezone('UTC', ts) AS ts, model, arg_max(probs, scored_at) AS probs
  FROM model_scores WHERE probs IS NOT NULL GROUP BY 1, 2, 3
)
SELECT symbol, ts, model,
       CASE WHEN probs[1] >= 0.9 THEN 'buy' WHEN probs[2] >= 0.9 THEN 'sell' ELSE 'none' END AS decision
FROM sc
