-- Clean positioned rate bars: identical repeated rows once, broken bars dropped.
bars AS (
  SELECT DISTINCT symbol, make_timestamp(time * 1000000) AS ts, time, open, high, low, close
  FROM rates WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
),
s AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS INTEGER) AS i,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM bars
)
