-- Per pass: records, pairs, and pairs whose unordered record pair the other pass also finds.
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
), n AS (
  SELECT pass_no, count(*)::BIGINT AS n_records FROM k GROUP BY pass_no
), c AS (
  SELECT pass_no, count(*)::BIGINT AS n_pairs,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs q WHERE q.pass_no <> pairs.pass_no AND q.x = pairs.x AND q.y = pairs.y))::BIGINT AS n_shared
  FROM pairs GROUP BY pass_no
)
SELECT CAST(n.pass_no AS INTEGER) AS pass_no, n_records, coalesce(n_pairs, 0)::BIGINT AS n_pairs, coalesce(n_shared, 0)::BIGINT AS n_shared
FROM n LEFT JOIN c USING (pass_no)
