-- Each ticket with the first quote after its entry that hits a level.
ends AS (
  SELECT t.symbol, t.ts, t.model,
         min({'ts': timezone('UTC', v.ts), 'tick_id': v.tick_id, 'p': CASE WHEN t.side = 'buy' THEN v.bid ELSE v.ask END}) AS e
  FROM tickets t JOIN ticks v ON v.symbol = t.symbol AND timezone('UTC', v.ts) > t.ts + INTERVAL 15 MINUTES
  WHERE v.bid > 0 AND v.ask > 0 AND v.bid <= v.ask
    AND CASE WHEN t.side = 'buy' THEN v.bid <= t.sl OR v.bid > t.tp ELSE v.ask >= t.sl OR v.ask < t.tp END
  GROUP BY 1, 2, 3
),
outcomes AS (
  SELECT t.symbol, t.ts, t.model, t.side, t.price,
         CASE WHEN e IS NULL THEN 'open' WHEN CASE WHEN t.side = 'buy' THEN e.p <= t.sl ELSE e.p >= t.sl END THEN 'loss' ELSE 'win' END AS outcome,
         e.ts AS exit_ts, e.p AS exit_price,
         CASE WHEN t.side = 'buy' THEN e.p - t.price ELSE t.price - e.p END * t.volume * i.contract_size AS profit
  FROM tickets t LEFT JOIN ends USING (symbol, ts, model) LEFT JOIN instruments i ON i.symbol = t.symbol
)
