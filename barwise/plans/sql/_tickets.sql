-- Order tickets of confident scores.
sc AS (
  SELECT symbol, timezone('UTC', ts) AS ts, model, arg_max(probs, scored_at) AS probs
  FROM model_scores WHERE probs IS NOT NULL GROUP BY 1, 2, 3
),
d AS (
  SELECT symbol, ts, model, CASE WHEN probs[1] >= 0.9 THEN 'buy' WHEN probs[2] >= 0.9 THEN 'sell' END AS side
  FROM sc
),
p AS (
  SELECT d.symbol, d.ts, d.model, d.side, arg_max(q.ask, (q.ts, q.tick_id)) AS price
  FROM d JOIN q ON q.symbol = d.symbol AND q.ts <= d.ts + INTERVAL 15 MINUTES
  WHERE d.side IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
tickets AS (
  SELECT symbol, ts, model, side, price,
         CASE WHEN side = 'buy' THEN price - 0.0010::DOUBLE ELSE price + 0.0010::DOUBLE END AS sl,
         CASE WHEN side = 'buy' THEN price + 0.0006::DOUBLE - 0.00007::DOUBLE ELSE price - 0.0006::DOUBLE + 0.00007::DOUBLE END AS tp,
         0.6::DOUBLE AS volume
  FROM p
)
