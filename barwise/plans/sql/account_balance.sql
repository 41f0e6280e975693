WITH
-- @quotes
,
-- @tickets
,
-- @outcomes
, legs AS (
  SELECT i.base, i.quote, timezone('UTC', v.ts) AS ts, v.tick_id, v.bid, v.ask
  FROM ticks v JOIN instruments i USING (symbol) WHERE v.bid > 0 AND v.ask > 0 AND v.bid <= v.ask
),
closed AS (
  SELECT o.*, i.quote AS currency FROM outcomes o LEFT JOIN instruments i USING (symbol) WHERE o.outcome <> 'open'
),
moments AS (SELECT DISTINCT currency, exit_ts FROM closed WHERE currency <> 'USD'),
rates_at AS (
  SELECT m.currency, m.exit_ts,
         arg_max(l.bid, (l.ts, l.tick_id)) FILTER (l.quote = 'USD') AS bid, arg_max(l.ask, (l.ts, l.tick_id)) FILTER (l.base = 'USD') AS ask
  FROM moments m JOIN legs l ON l.ts <= m.exit_ts
   AND ((l.quote = 'USD' AND l.base = m.currency) OR (l.base = 'USD' AND l.quote = m.currency))
  GROUP BY 1, 2
),
gains AS (
  SELECT model, exit_ts, CASE WHEN currency = 'USD' THEN profit WHEN bid IS NOT NULL THEN profit * bid ELSE profit / ask END AS gain
  FROM closed LEFT JOIN rates_at USING (currency, exit_ts)
),
days AS (
  SELECT model, CAST(exit_ts AS DATE) AS date, count(gain) AS trades, count(*) - count(gain) AS unconverted, coalesce(sum(gain), 0) AS profit
  FROM gains GROUP BY 1, 2
)
SELECT *, sum(profit) OVER (PARTITION BY model ORDER BY date) AS balance FROM days
