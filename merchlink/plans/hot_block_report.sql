-- The 20 largest blocks per pass with their share of the pass's records.
WITH r AS (SELECT * FROM merchant_records QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
k AS (
  SELECT 1 AS pass_no, rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(city, '')), 3, 'x') AS block_key FROM r
  UNION ALL
  SELECT 2, rpad(lower(coalesce(zip, '')), 5, 'x') || rpad(lower(coalesce(addr1, '')), 4, 'x') FROM r
), b AS (
  SELECT pass_no, block_key, count(*)::BIGINT AS n_records FROM k GROUP BY pass_no, block_key
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pass_no ORDER BY n_records DESC, block_key) AS INTEGER) AS block_rank,
         sum(n_records) OVER (PARTITION BY pass_no) AS total
  FROM b
)
SELECT pass_no, block_rank, block_key, n_records, n_records / total AS share FROM ranked WHERE block_rank <= 20
