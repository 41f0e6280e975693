-- Features (EMA distances, ATR 14) after warm-up, 80/20 split, train-fitted scaling,
-- positions within each split and the look-back window of up to 50 earlier rows.
f AS (
  SELECT symbol, ts, high, low, close, ema_50 - close AS ema_short, ema_100 - close AS ema_mid,
         ema_200 - close AS ema_long, atr_14 AS atr
  FROM ind WHERE ema_50 IS NOT NULL AND ema_100 IS NOT NULL AND ema_200 IS NOT NULL AND atr_14 IS NOT NULL
),
p AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS j, count(*) OVER (PARTITION BY symbol) AS nn
  FROM f
),
sp AS (SELECT *, CASE WHEN j < round(0.8 * nn) THEN 'train' ELSE 'test' END AS split FROM p),
st AS (
  SELECT symbol, min(ema_short) AS a1, max(ema_short) AS b1, min(ema_mid) AS a2, max(ema_mid) AS b2,
         min(ema_long) AS a3, max(ema_long) AS b3, min(atr) AS a4, max(atr) AS b4
  FROM sp WHERE split = 'train' GROUP BY symbol
),
sc AS (
  SELECT sp.symbol, sp.ts, sp.high, sp.low, sp.close, sp.split,
         CASE WHEN b1 = a1 THEN -1.0 ELSE -1 + (ema_short - a1) / (b1 - a1) * 2 END AS x_short,
         CASE WHEN b2 = a2 THEN -1.0 ELSE -1 + (ema_mid - a2) / (b2 - a2) * 2 END AS x_mid,
         CASE WHEN b3 = a3 THEN -1.0 ELSE -1 + (ema_long - a3) / (b3 - a3) * 2 END AS x_long,
         CASE WHEN b4 = a4 THEN -1.0 ELSE -1 + (atr - a4) / (b4 - a4) * 2 END AS x_atr
  FROM sp JOIN st USING (symbol)
),
kk AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, split ORDER BY ts) - 1 AS k,
         count(*) OVER (PARTITION BY symbol, split) AS m
  FROM sc
),
tw AS (
  SELECT *, list([x_mid, x_long, x_short, x_atr]) OVER (
           PARTITION BY symbol, split ORDER BY k ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS xall
  FROM kk
)
