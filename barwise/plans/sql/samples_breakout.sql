WITH RECURSIVE
-- @bars
,
-- @recurrences
,
-- @band_signals
,
-- @kept_signals
, bw AS (
  SELECT symbol, i,
         list([close, ema_200, u10, l10]) OVER w AS x10,
         list([close, ema_200, u20, l20]) OVER w AS x20
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
),
smp AS (
  SELECT o.symbol, o.ts, CAST(o.band AS INTEGER) AS band, o.side,
         CASE WHEN o.band = 10 THEN bw.x10 ELSE bw.x20 END AS x, o.outcome AS label
  FROM outcomes o JOIN bw USING (symbol, i)
  WHERE o.i > 20
)
SELECT * FROM smp WHERE NOT list_bool_or(list_transform(flatten(x), lambda v: v IS NULL))
