WITH
-- @ticks
,
p AS (
  SELECT vt.symbol, CAST(hour(timezone('UTC', vt.ts)) AS INTEGER) AS hour, round((vt.ask - vt.bid) / i.point) AS points
  FROM vt JOIN instruments i ON i.symbol = vt.symbol
)
SELECT symbol, hour, count(*) AS quotes, avg(points) AS mean_points,
       quantile_disc(points, 0.5) AS median_points, quantile_disc(points, 0.95) AS p95_points
FROM p GROUP BY symbol, hour
