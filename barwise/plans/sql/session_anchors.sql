WITH
-- @bars
SELECT symbol, ts, close FROM s
WHERE time % 86400 > 6 * 3600 AND time % 86400 < 21 * 3600
