WITH
-- @bars
,
hits AS (
  SELECT st.setting, a.symbol, a.i, st.look_forward + 1 AS never,
         min(b.i - a.i) FILTER (WHERE b.high > a.close + st.tp) AS bt,
         min(b.i - a.i) FILTER (WHERE b.low <= a.close - st.sl) AS bs,
         min(b.i - a.i) FILTER (WHERE b.low < a.close - st.tp) AS st_,
         min(b.i - a.i) FILTER (WHERE b.high >= a.close + st.sl) AS ss
  FROM s a JOIN barrier_settings st ON a.i + st.look_forward <= a.n - 1
  JOIN s b ON b.symbol = a.symbol AND b.i BETWEEN a.i + 1 AND a.i + st.look_forward
  GROUP BY st.setting, a.symbol, a.i, st.look_forward
),
l AS (
  SELECT setting, symbol,
         CAST(CASE WHEN coalesce(st_, never) < coalesce(ss, never) AND coalesce(st_, never) <= coalesce(bt, never) THEN 1
                   WHEN coalesce(bt, never) < coalesce(bs, never) THEN 0 ELSE 2 END AS INTEGER) AS label
  FROM hits
)
SELECT setting, symbol, label, count(*) AS bars FROM l GROUP BY 1, 2, 3
