WITH RECURSIVE
-- @bars
,
-- @recurrences
SELECT symbol, ts, ema_50 - close AS ema_short, ema_100 - close AS ema_mid, ema_200 - close AS ema_long FROM ind
