WITH
-- @bars
SELECT symbol, ts, CAST(n - i AS INTEGER) AS rank, open, high, low, close FROM s WHERE n - i <= 50
