-- Each unique record's blocking key per pass: lower-cased prefixes cut or padded with 'x'.
WITH r AS (SELECT * FROM merchant_records QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1)
SELECT 1 AS pass_no, source_file, line_no, rec_id,
       rpad(lower(coalesce(name, '')), 6, 'x') || rpad(lower(coalesce(city, '')), 3, 'x') AS block_key FROM r
UNION ALL
SELECT 2, source_file, line_no, rec_id,
       rpad(lower(coalesce(zip, '')), 5, 'x') || rpad(lower(coalesce(addr1, '')), 4, 'x') FROM r
