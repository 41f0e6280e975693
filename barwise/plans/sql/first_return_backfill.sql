WITH
-- @bars
SELECT symbol, ts,
       CASE WHEN i = 0 THEN ln(lead(open) OVER w / open) ELSE ln(open / lag(open) OVER w) END AS r_open,
       CASE WHEN i = 0 THEN ln(lead(high) OVER w / high) ELSE ln(high / lag(high) OVER w) END AS r_high,
       CASE WHEN i = 0 THEN ln(lead(low) OVER w / low) ELSE ln(low / lag(low) OVER w) END AS r_low,
       CASE WHEN i = 0 THEN ln(lead(close) OVER w / close) ELSE ln(close / lag(close) OVER w) END AS r_close
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts)
