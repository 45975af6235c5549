-- Both passes' sorted-neighbourhood pairs (windows 4 and 3), concatenated.
WITH r AS (SELECT * FROM merchant_records QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
k AS (
  SELECT 1 AS pass_no, 4 AS w, source_file, line_no, rec_id, rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(city, '')), 3, 'x') AS block_key FROM r
  UNION ALL
  SELECT 2, 3, source_file, line_no, rec_id, rpad(lower(coalesce(zip, '')), 5, 'x') || rpad(lower(coalesce(addr1, '')), 4, 'x') FROM r
), p AS (
  SELECT *, row_number() OVER (PARTITION BY pass_no ORDER BY block_key, source_file, line_no) AS pos FROM k
)
SELECT CAST(a.pass_no AS INTEGER) AS pass_no, a.source_file AS left_source_file, a.line_no AS left_line_no, a.rec_id AS left_rec_id,
       b.source_file AS right_source_file, b.line_no AS right_line_no, b.rec_id AS right_rec_id
FROM p a JOIN p b ON a.pass_no = b.pass_no AND b.pos - a.pos BETWEEN 1 AND a.w - 1
