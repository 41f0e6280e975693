-- Valid ticks, each tick_id once.
vt AS (
  SELECT DISTINCT tick_id, symbol, ts, received_at, bid, ask, volume FROM ticks
  WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid > 0 AND ask > 0 AND bid <= ask
)
