-- Valid asks, each tick once.
q AS (
  SELECT DISTINCT tick_id, symbol, timezone('UTC', ts) AS ts, ask FROM ticks WHERE ask IS NOT NULL AND ask > 0
)
