WITH
-- @bars
SELECT symbol, ts,
       ln(open / lag(open) OVER w) AS log_open,
       ln(high / lag(high) OVER w) AS log_high,
       ln(low / lag(low) OVER w) AS log_low,
       ln(close / lag(close) OVER w) AS log_close
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts)
