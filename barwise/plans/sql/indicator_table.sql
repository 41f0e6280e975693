WITH RECURSIVE
-- @bars
,
-- @recurrences
SELECT symbol, ts,
       ln(open / lag(open) OVER w) AS log_open, ln(high / lag(high) OVER w) AS log_high,
       ln(low / lag(low) OVER w) AS log_low, ln(close / lag(close) OVER w) AS log_close,
       ema_12, ema_21, ema_50, ema_90, ema_100, ema_180, ema_200, tr, atr_7, atr_14, atr_21,
       CASE WHEN i >= 9 THEN avg(close) OVER w10 + 2 * stddev_pop(close) OVER w10 END AS bb_upper_10,
       CASE WHEN i >= 9 THEN avg(close) OVER w10 - 2 * stddev_pop(close) OVER w10 END AS bb_lower_10,
       CASE WHEN i >= 19 THEN avg(close) OVER w20 + 2 * stddev_pop(close) OVER w20 END AS bb_upper_20,
       CASE WHEN i >= 19 THEN avg(close) OVER w20 - 2 * stddev_pop(close) OVER w20 END AS bb_lower_20,
       ha_close, ha_open, ha_high, ha_low,
       CAST(CASE WHEN ha_low = ha_open THEN 1 ELSE 0 END AS INTEGER) AS strong_bull,
       CAST(CASE WHEN ha_high = ha_open THEN 1 ELSE 0 END AS INTEGER) AS strong_bear,
       CAST(CASE WHEN ha_low <> ha_open AND ha_high <> ha_open THEN 1 ELSE 0 END AS INTEGER) AS neutral
FROM ind
WINDOW w AS (PARTITION BY symbol ORDER BY i),
       w10 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
