-- Each unordered pair of the two passes once, with the number of passes that found it.
WITH r AS (SELECT * FROM merchant_records QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
k AS (
  SELECT 1 AS pass_no, 4 AS w, source_file, line_no, rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(city, '')), 3, 'x') AS block_key FROM r
  UNION ALL
  SELECT 2, 3, source_file, line_no, rpad(lower(coalesce(zip, '')), 5, 'x') || rpad(lower(coalesce(addr1, '')), 4, 'x') FROM r
), p AS (
  SELECT *, row_number() OVER (PARTITION BY pass_no ORDER BY block_key, source_file, line_no) AS pos FROM k
), pairs AS (
  SELECT a.pass_no, least((a.source_file, a.line_no), (b.source_file, b.line_no)) AS x,
         greatest((a.source_file, a.line_no), (b.source_file, b.line_no)) AS y
  FROM p a JOIN p b ON a.pass_no = b.pass_no AND b.pos - a.pos BETWEEN 1 AND a.w - 1
)
SELECT x[1] AS a_source_file, x[2] AS a_line_no, y[1] AS b_source_file, y[2] AS b_line_no,
       CAST(count(DISTINCT pass_no) AS INTEGER) AS n_passes
FROM pairs GROUP BY x, y
