SELECT symbol, timezone('UTC', ts) AS ts, model, probs[1] AS p_buy, probs[2] AS p_sell, probs[3] AS p_hold,
       timezone('UTC', scored_at) AS scored_at
FROM (
  SELECT symbol, ts, model, arg_max(probs, scored_at) AS probs, max(scored_at) AS scored_at
  FROM model_scores WHERE probs IS NOT NULL AND len(probs) = 3 GROUP BY 1, 2, 3
)
