WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @band_signals
,
-- @kept_signals
SELECT symbol, CAST(band AS INTEGER) AS band, side, count(*) AS signals,
       count(*) FILTER (WHERE (side = 'long' AND outcome = 0) OR (side = 'short' AND outcome = 1)) AS wins,
       count(*) FILTER (WHERE (side = 'long' AND outcome = 0) OR (side = 'short' AND outcome = 1)) / count(*) AS win_rate
FROM outcomes GROUP BY 1, 2, 3
