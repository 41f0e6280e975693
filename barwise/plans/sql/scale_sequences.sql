WITH
-- @bars
,
-- @windows21
, r AS (
  SELECT symbol, ts,
         list_transform(range(2, 22), lambda k: ln(seq[k][1] / seq[k - 1][1])) AS r1,
         list_transform(range(2, 22), lambda k: ln(seq[k][2] / seq[k - 1][2])) AS r2,
         list_transform(range(2, 22), lambda k: ln(seq[k][3] / seq[k - 1][3])) AS r3,
         list_transform(range(2, 22), lambda k: ln(seq[k][4] / seq[k - 1][4])) AS r4
  FROM w21 WHERE i >= 20
),
m AS (
  SELECT *, list_min(r1) AS a1, list_max(r1) AS b1, list_min(r2) AS a2, list_max(r2) AS b2,
         list_min(r3) AS a3, list_max(r3) AS b3, list_min(r4) AS a4, list_max(r4) AS b4
  FROM r
),
sc AS (
  SELECT symbol, ts,
         list_transform(r1, lambda v: CASE WHEN b1 = a1 THEN -2.0 ELSE -2.0 + (v - a1) / (b1 - a1) * 4.0 END) AS s1,
         list_transform(r2, lambda v: CASE WHEN b2 = a2 THEN -2.0 ELSE -2.0 + (v - a2) / (b2 - a2) * 4.0 END) AS s2,
         list_transform(r3, lambda v: CASE WHEN b3 = a3 THEN -2.0 ELSE -2.0 + (v - a3) / (b3 - a3) * 4.0 END) AS s3,
         list_transform(r4, lambda v: CASE WHEN b4 = a4 THEN -2.0 ELSE -2.0 + (v - a4) / (b4 - a4) * 4.0 END) AS s4
  FROM m
)
SELECT symbol, ts,
       list_concat([[s1[1], s2[1], s3[1], s4[1]]],
                   list_transform(range(1, 21), lambda k: [s1[k], s2[k], s3[k], s4[k]])) AS seq
FROM sc
