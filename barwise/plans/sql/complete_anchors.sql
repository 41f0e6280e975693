WITH
-- @bars
SELECT symbol, ts, i FROM s WHERE i > 30 AND i + 15 <= n - 1
