WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @band_signals
,
-- @kept_signals
SELECT symbol, ts, CAST(band AS INTEGER) AS band, side, stop, target FROM brk
