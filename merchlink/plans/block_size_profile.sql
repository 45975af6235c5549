-- Size and first sorted position of every block per pass.
WITH r AS (SELECT * FROM merchant_records QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
k AS (
  SELECT 1 AS pass_no, source_file, line_no, rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(city, '')), 3, 'x') AS block_key FROM r
  UNION ALL
  SELECT 2, source_file, line_no, rpad(lower(coalesce(zip, '')), 5, 'x') || rpad(lower(coalesce(addr1, '')), 4, 'x') FROM r
), p AS (
  SELECT *, row_number() OVER (PARTITION BY pass_no ORDER BY block_key, source_file, line_no) AS pos FROM k
)
SELECT pass_no, block_key, count(*)::BIGINT AS n_records, min(pos)::BIGINT AS first_pos FROM p GROUP BY pass_no, block_key
