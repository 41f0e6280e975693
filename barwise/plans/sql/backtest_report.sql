WITH
-- @quotes
,
-- @tickets
,
-- @outcomes
, steps AS (
  SELECT model, symbol, exit_ts, sum(profit) AS profit FROM outcomes WHERE outcome <> 'open' GROUP BY 1, 2, 3
),
totals AS (
  SELECT *, sum(profit) OVER (PARTITION BY model, symbol ORDER BY exit_ts) AS total FROM steps
),
falls AS (
  SELECT model, symbol, total, greatest(0, max(total) OVER (PARTITION BY model, symbol ORDER BY exit_ts)) - total AS fall FROM totals
),
deepest AS (
  SELECT model, symbol, max(fall) AS max_drawdown FROM falls GROUP BY 1, 2
),
counts AS (
  SELECT model, symbol, count(*) FILTER (outcome <> 'open') AS trades, count(*) FILTER (outcome = 'open') AS open_trades,
         count(*) FILTER (outcome = 'win') AS wins, sum(profit) AS profit
  FROM outcomes GROUP BY 1, 2
)
SELECT model, symbol, trades, open_trades, wins, wins / nullif(trades, 0) AS win_rate,
       CASE WHEN trades = 0 THEN 0 ELSE profit END AS profit, CASE WHEN trades = 0 THEN 0 ELSE max_drawdown END AS max_drawdown
FROM counts LEFT JOIN deepest USING (model, symbol)
