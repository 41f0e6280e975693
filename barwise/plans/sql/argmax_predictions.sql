SELECT DISTINCT symbol, timezone('UTC', ts) AS ts, model, timezone('UTC', scored_at) AS scored_at,
       CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS pred
FROM model_scores WHERE probs IS NOT NULL
