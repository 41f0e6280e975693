WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @training
, settings AS (SELECT * FROM barrier_settings),
-- @training_label
SELECT symbol, ts, x, label, onehot FROM samples1h WHERE setting = 'tp_15_sl_10' AND split = 'test'
