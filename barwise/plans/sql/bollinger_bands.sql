WITH
-- @bars
SELECT symbol, ts,
       CASE WHEN i >= 9 THEN avg(close) OVER w10 + 2 * stddev_pop(close) OVER w10 END AS bb_upper_10,
       CASE WHEN i >= 9 THEN avg(close) OVER w10 - 2 * stddev_pop(close) OVER w10 END AS bb_lower_10,
       CASE WHEN i >= 19 THEN avg(close) OVER w20 + 2 * stddev_pop(close) OVER w20 END AS bb_upper_20,
       CASE WHEN i >= 19 THEN avg(close) OVER w20 - 2 * stddev_pop(close) OVER w20 END AS bb_lower_20
FROM s
WINDOW w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
