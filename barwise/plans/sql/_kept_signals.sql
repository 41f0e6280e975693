-- Greedy debouncing: from each (symbol, band, side)'s first signal, repeatedly take the
-- first signal more than 3 bars after the last kept one.
sig AS (
  SELECT x.symbol, x.band, x.side, x.i, x.ts, b.close, b.high, b.low, b.n
  FROM x JOIN (SELECT symbol, i, close, high, low, n FROM s) b USING (symbol, i)
  WHERE x.side IS NOT NULL
),
kept AS (
  SELECT symbol, band, side, min(i) AS i FROM sig GROUP BY 1, 2, 3
  UNION ALL
  SELECT k.symbol, k.band, k.side,
         (SELECT min(g.i) FROM sig g WHERE g.symbol = k.symbol AND g.band = k.band AND g.side = k.side AND g.i > k.i + 3)
  FROM kept k WHERE k.i IS NOT NULL
),
ks AS (
  SELECT g.*,
         CASE WHEN g.side = 'long' THEN g.close - g.low ELSE g.high - g.close END AS d
  FROM sig g JOIN kept k USING (symbol, band, side, i)
),
br AS (
  SELECT *, CASE WHEN d >= 0.0015::DOUBLE THEN 0.0010::DOUBLE WHEN d <= 0.0005::DOUBLE THEN 0.0005::DOUBLE ELSE d END AS stop
  FROM ks
),
brk AS (
  SELECT *, CASE WHEN band = 10 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END * stop AS target FROM br
),
oc AS (
  SELECT k.symbol, k.ts, k.band, k.side, k.i,
         coalesce(min(b.i - k.i) FILTER (WHERE b.high > k.close + k.target), 15) AS bt,
         coalesce(min(b.i - k.i) FILTER (WHERE b.low <= k.close - k.stop), 15) AS bs,
         coalesce(min(b.i - k.i) FILTER (WHERE b.low < k.close - k.target), 15) AS st,
         coalesce(min(b.i - k.i) FILTER (WHERE b.high >= k.close + k.stop), 15) AS ss
  FROM brk k JOIN s b ON b.symbol = k.symbol AND b.i BETWEEN k.i + 1 AND k.i + 14
  WHERE k.i + 15 < k.n
  GROUP BY 1, 2, 3, 4, 5
),
outcomes AS (
  SELECT symbol, ts, band, side, i,
         CAST(CASE WHEN side = 'long' AND bt < 15 AND bt <= bs THEN 0
                   WHEN side = 'short' AND st < ss THEN 1 ELSE 2 END AS INTEGER) AS outcome
  FROM oc
)
