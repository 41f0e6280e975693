WITH RECURSIVE
-- @file_bars
,
-- @recurrences
,
-- @training
, settings AS (SELECT 'tp_15_sl_10' AS setting, 0.0010::DOUBLE AS sl, 0.0015::DOUBLE AS tp, 15 AS look_forward, 30 AS look_back),
-- @training_label
SELECT symbol, ts, split, x, label, onehot FROM samples1h
