-- First-touch labels within each split, per barrier setting; x is the last look_back rows.
tl AS (
  SELECT g.setting, a.symbol, a.ts, a.split, a.k, g.look_back,
         list_slice(a.xall, len(a.xall) - g.look_back + 1, len(a.xall)) AS x,
         coalesce(min(b.k - a.k) FILTER (WHERE b.high > a.close + g.tp), g.look_forward + 1) AS bt,
         coalesce(min(b.k - a.k) FILTER (WHERE b.low <= a.close - g.sl), g.look_forward + 1) AS bs,
         coalesce(min(b.k - a.k) FILTER (WHERE b.low < a.close - g.tp), g.look_forward + 1) AS st_,
         coalesce(min(b.k - a.k) FILTER (WHERE b.high >= a.close + g.sl), g.look_forward + 1) AS ss
  FROM tw a JOIN settings g ON a.k > g.look_back AND a.k + g.look_forward <= a.m - 1
  JOIN kk b ON b.symbol = a.symbol AND b.split = a.split AND b.k BETWEEN a.k + 1 AND a.k + g.look_forward
  GROUP BY g.setting, a.symbol, a.ts, a.split, a.k, a.xall, g.look_back, g.look_forward
),
samples AS (
  SELECT setting, symbol, ts, split, x,
         CAST(CASE WHEN st_ < ss AND st_ <= bt THEN 1 WHEN bt < bs THEN 0 ELSE 2 END AS INTEGER) AS label
  FROM tl
),
samples1h AS (
  SELECT *, [CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END,
             CASE WHEN label = 2 THEN 1.0 ELSE 0.0 END]::FLOAT[] AS onehot
  FROM samples
)
