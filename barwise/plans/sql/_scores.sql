-- Latest non-null scoring per (symbol, ts, model).
sc AS (
  SELECT symbol, timezone('UTC', ts) AS ts, model, arg_max(probs, scored_at) AS probs, max(scored_at) AS scored_at
  FROM model_scores WHERE probs IS NOT NULL GROUP BY 1, 2, 3
),
swl AS (
  SELECT sc.symbol, sc.ts, sc.model, probs[1] AS p_buy, probs[2] AS p_sell, probs[3] AS p_hold, ft.label,
         CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS pred
  FROM sc JOIN first_touch ft ON ft.symbol = sc.symbol AND ft.ts = sc.ts
)
