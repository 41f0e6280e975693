WITH
-- @ticks
SELECT tick_id, symbol, timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at, bid, ask, volume,
       (bid + ask) / 2 AS mid, ask - bid AS spread
FROM vt
