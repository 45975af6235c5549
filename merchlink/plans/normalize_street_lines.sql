-- Both street lines scrubbed of symbols, digit-only lines and the word NULL, then merged.
WITH s AS (
  SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key,
         trim(regexp_replace(upper(coalesce(addr1, '')), '[~!@#$%^&*()+={}:;]', '', 'g'), ' ') AS a1,
         trim(regexp_replace(upper(coalesce(addr2, '')), '[~!@#$%^&*()+={}:;]', '', 'g'), ' ') AS a2
  FROM merchant_records
), d AS (
  SELECT surr_key,
         CASE WHEN regexp_full_match(a1, '[0-9]+') THEN '' ELSE a1 END AS a1,
         CASE WHEN regexp_full_match(a2, '[0-9]+') THEN '' ELSE a2 END AS a2
  FROM s
), n AS (
  SELECT surr_key,
         trim(replace(replace(' ' || a1 || ' ', ' NULL ', '  '), ' NULL ', '  '), ' ') AS addr1,
         trim(replace(replace(' ' || a2 || ' ', ' NULL ', '  '), ' NULL ', '  '), ' ') AS addr2
  FROM d
)
SELECT surr_key, addr1, addr2, concat_ws(' ', nullif(addr1, ''), nullif(addr2, '')) AS street FROM n
