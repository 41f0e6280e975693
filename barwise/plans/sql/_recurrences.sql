-- Sequential recurrences per symbol (EMA warm-up sums, Wilder ATR, Heikin-Ashi open), one row per step.
rec AS (
  SELECT s.symbol,
         s.i,
         s.n,
         s.ts,
         s.open,
         s.high,
         s.low,
         s.close,
         s.close AS e12,
         s.close AS e21,
         s.close AS e50,
         s.close AS e90,
         s.close AS e100,
         s.close AS e180,
         s.close AS e200,
         CAST(NULL AS DOUBLE) AS tr,
         0.0::DOUBLE AS a7,
         0.0::DOUBLE AS a14,
         0.0::DOUBLE AS a21,
         (s.open + s.close) / 2 AS hao,
         (s.high + s.low + s.close + s.open) / 4 AS hac
  FROM s WHERE s.i = 0
  UNION ALL
  SELECT s.symbol,
         s.i,
         s.n,
         s.ts,
         s.open,
         s.high,
         s.low,
         s.close,
         CASE WHEN s.i < 11 THEN r.e12 + s.close WHEN s.i = 11 THEN (r.e12 + s.close) / 12.0 ELSE (1.0 - (2.0 / 13)) * r.e12 + (2.0 / 13) * s.close END,
         CASE WHEN s.i < 20 THEN r.e21 + s.close WHEN s.i = 20 THEN (r.e21 + s.close) / 21.0 ELSE (1.0 - (2.0 / 22)) * r.e21 + (2.0 / 22) * s.close END,
         CASE WHEN s.i < 49 THEN r.e50 + s.close WHEN s.i = 49 THEN (r.e50 + s.close) / 50.0 ELSE (1.0 - (2.0 / 51)) * r.e50 + (2.0 / 51) * s.close END,
         CASE WHEN s.i < 89 THEN r.e90 + s.close WHEN s.i = 89 THEN (r.e90 + s.close) / 90.0 ELSE (1.0 - (2.0 / 91)) * r.e90 + (2.0 / 91) * s.close END,
         CASE WHEN s.i < 99 THEN r.e100 + s.close WHEN s.i = 99 THEN (r.e100 + s.close) / 100.0 ELSE (1.0 - (2.0 / 101)) * r.e100 + (2.0 / 101) * s.close END,
         CASE WHEN s.i < 179 THEN r.e180 + s.close WHEN s.i = 179 THEN (r.e180 + s.close) / 180.0 ELSE (1.0 - (2.0 / 181)) * r.e180 + (2.0 / 181) * s.close END,
         CASE WHEN s.i < 199 THEN r.e200 + s.close WHEN s.i = 199 THEN (r.e200 + s.close) / 200.0 ELSE (1.0 - (2.0 / 201)) * r.e200 + (2.0 / 201) * s.close END,
         greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close)),
         CASE WHEN s.i < 7 THEN r.a7 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close)) WHEN s.i = 7 THEN (r.a7 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close))) / 7.0 ELSE (1.0 - 1.0 / 7) * r.a7 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close)) / 7.0 END,
         CASE WHEN s.i < 14 THEN r.a14 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close)) WHEN s.i = 14 THEN (r.a14 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close))) / 14.0 ELSE (1.0 - 1.0 / 14) * r.a14 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close)) / 14.0 END,
         CASE WHEN s.i < 21 THEN r.a21 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close)) WHEN s.i = 21 THEN (r.a21 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close))) / 21.0 ELSE (1.0 - 1.0 / 21) * r.a21 + greatest(s.high - s.low, abs(s.high - r.close), abs(s.low - r.close)) / 21.0 END,
         (r.hao + r.hac) / 2,
         (s.high + s.low + s.close + s.open) / 4
  FROM rec r JOIN s ON s.symbol = r.symbol AND s.i = r.i + 1
),
ind AS (
  SELECT symbol,
         ts,
         i,
         n,
         open,
         high,
         low,
         close,
         tr,
         CASE WHEN i >= 11 THEN e12 END AS ema_12,
         CASE WHEN i >= 20 THEN e21 END AS ema_21,
         CASE WHEN i >= 49 THEN e50 END AS ema_50,
         CASE WHEN i >= 89 THEN e90 END AS ema_90,
         CASE WHEN i >= 99 THEN e100 END AS ema_100,
         CASE WHEN i >= 179 THEN e180 END AS ema_180,
         CASE WHEN i >= 199 THEN e200 END AS ema_200,
         CASE WHEN i >= 7 THEN a7 END AS atr_7,
         CASE WHEN i >= 14 THEN a14 END AS atr_14,
         CASE WHEN i >= 21 THEN a21 END AS atr_21,
         hac AS ha_close,
         hao AS ha_open,
         greatest(high, open, close, hao) AS ha_high,
         least(low, open, close, hao) AS ha_low
  FROM rec
)
