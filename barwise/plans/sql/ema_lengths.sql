WITH RECURSIVE
-- @bars
,
-- @recurrences
SELECT symbol, ts, ema_12, ema_21, ema_50, ema_90, ema_100, ema_180, ema_200 FROM ind
