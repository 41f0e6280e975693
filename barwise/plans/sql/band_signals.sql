WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @band_signals
SELECT symbol, ts, CAST(band AS INTEGER) AS band, side, i FROM x WHERE side IS NOT NULL
