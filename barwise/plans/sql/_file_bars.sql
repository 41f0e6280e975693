-- Bars parsed from the exported .csv file lines, positioned per symbol.
l AS (
  SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
  FROM bar_lines WHERE lower(file_name) LIKE '%.csv'
),
fl AS (
  SELECT file_name, line_no, string_split(t, ';') AS p FROM l
  WHERE t <> '' AND lower(trim(string_split(t, ';')[1])) <> 'date'
),
okl AS (
  SELECT file_name, line_no,
         upper(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '(?i)^(.*?)_M15', 1)) AS symbol,
         try_strptime(p[1] || ' ' || p[2], '%Y.%m.%d %H:%M') AS ts, p
  FROM fl
  WHERE len(p) = 7
    AND regexp_full_match(p[1], '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') AND regexp_full_match(p[2], '[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(p[4], '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(p[5], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(p[6], '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(p[7], '[+-]?[0-9]+(\.[0-9]+)?')
),
bars AS (
  SELECT symbol, ts::TIMESTAMP AS ts, CAST(epoch(ts::TIMESTAMP) AS BIGINT) AS time,
         arg_max(p[3]::DOUBLE, (file_name, line_no)) AS open, arg_max(p[4]::DOUBLE, (file_name, line_no)) AS high,
         arg_max(p[5]::DOUBLE, (file_name, line_no)) AS low, arg_max(p[6]::DOUBLE, (file_name, line_no)) AS close
  FROM okl WHERE ts IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS INTEGER) AS i,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM bars
)
