WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @training
, settings AS (SELECT * FROM barrier_settings),
-- @training_label
SELECT setting, symbol, ts, split, x, label, onehot FROM samples1h
