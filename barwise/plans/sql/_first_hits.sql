-- First-hit positions over the next 15 bars (16 when never), by brute-force self-join.
hits AS (
  SELECT a.symbol, a.ts, a.i, a.n,
         coalesce(min(b.i - a.i) FILTER (WHERE b.high > a.close + 0.0015::DOUBLE), 16) AS bt,
         coalesce(min(b.i - a.i) FILTER (WHERE b.low <= a.close - 0.0010::DOUBLE), 16) AS bs,
         coalesce(min(b.i - a.i) FILTER (WHERE b.low < a.close - 0.0015::DOUBLE), 16) AS st,
         coalesce(min(b.i - a.i) FILTER (WHERE b.high >= a.close + 0.0010::DOUBLE), 16) AS ss
  FROM s a JOIN s b ON b.symbol = a.symbol AND b.i BETWEEN a.i + 1 AND a.i + 15
  WHERE a.i + 15 <= a.n - 1
  GROUP BY a.symbol, a.ts, a.i, a.n
),
first_touch AS (
  SELECT symbol, ts, i,
         CAST(CASE WHEN st < ss AND st <= bt THEN 1 WHEN bt < bs THEN 0 ELSE 2 END AS INTEGER) AS label
  FROM hits
),
full_horizon AS (
  SELECT symbol, ts, i,
         CAST(CASE WHEN bt <= 15 AND bs > 15 THEN 0 WHEN st <= 15 AND ss > 15 THEN 1 ELSE 2 END AS INTEGER) AS label
  FROM hits
),
last_touch AS (
  -- every horizon bar k assigns; the last assignment wins
  SELECT h.symbol, h.ts, h.i,
         CAST(coalesce(arg_max(x.a, x.k) FILTER (WHERE x.a IS NOT NULL), 2) AS INTEGER) AS label
  FROM hits h JOIN (
      SELECT a.symbol, a.i, b.i - a.i AS k,
             CASE WHEN b.high > a.close + 0.0015::DOUBLE THEN (CASE WHEN b.i - a.i < hh.bs THEN 0 END)
                  WHEN b.low < a.close - 0.0015::DOUBLE THEN (CASE WHEN b.i - a.i < hh.ss THEN 1 END)
                  ELSE 2 END AS a
      FROM s a JOIN hits hh ON hh.symbol = a.symbol AND hh.i = a.i
      JOIN s b ON b.symbol = a.symbol AND b.i BETWEEN a.i + 1 AND a.i + 15
  ) x ON x.symbol = h.symbol AND x.i = h.i
  GROUP BY h.symbol, h.ts, h.i
)
