WITH
-- @ticks
SELECT symbol, make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS ts,
       first(bid ORDER BY ts, tick_id) AS open, max(bid) AS high, min(bid) AS low,
       first(bid ORDER BY ts DESC, tick_id DESC) AS close, count(*) AS ticks
FROM vt GROUP BY 1, 2
