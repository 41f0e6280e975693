WITH RECURSIVE
-- @bars
,
-- @recurrences
SELECT symbol, ts, ha_close, ha_open, ha_high, ha_low,
       CAST(CASE WHEN ha_low = ha_open THEN 1 ELSE 0 END AS INTEGER) AS strong_bull,
       CAST(CASE WHEN ha_high = ha_open THEN 1 ELSE 0 END AS INTEGER) AS strong_bear,
       CAST(CASE WHEN ha_low <> ha_open AND ha_high <> ha_open THEN 1 ELSE 0 END AS INTEGER) AS neutral
FROM ind
