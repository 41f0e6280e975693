WITH
-- @bars
SELECT symbol, ts,
       CASE WHEN i >= 4 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS sma_5,
       CASE WHEN i >= 9 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma_10,
       CASE WHEN i >= 19 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
       CASE WHEN i >= 49 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50
FROM s
