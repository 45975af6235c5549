-- zip5 as the first five characters; zip4 only when there is no zip5.
WITH z AS (SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key, zip, trim(coalesce(zip, ''), ' ') AS z FROM merchant_records)
SELECT surr_key, zip, substr(z, 1, 5) AS zip5,
       CASE WHEN substr(z, 1, 5) = '' AND strpos(z, '-') > 0 THEN substr(z, strpos(z, '-') + 1) ELSE '' END AS zip4
FROM z
