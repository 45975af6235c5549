-- Each merchant row's place-search string for each of the ten tiers.
WITH m AS (
  SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key,
         upper(trim(coalesce(name, ''), ' ')) AS n, upper(trim(coalesce(addr1, ''), ' ')) AS st,
         upper(trim(coalesce(city, ''), ' ')) AS c, upper(trim(coalesce(state, ''), ' ')) AS s,
         substr(upper(trim(coalesce(zip, ''), ' ')), 1, 5) AS z, '' AS z4, upper(trim(coalesce(country, ''), ' ')) AS co
  FROM merchant_records
), k AS (
  SELECT surr_key, 1 AS tier, concat_ws('+', n, st, c, s, z, z4, co) AS k FROM m
  UNION ALL SELECT surr_key, 2, concat_ws('+', n, c, s, z, z4, co) FROM m
  UNION ALL SELECT surr_key, 3, concat_ws('+', n, c, s, co) FROM m
  UNION ALL SELECT surr_key, 4, concat_ws('+', n, s, z, z4, co) FROM m
  UNION ALL SELECT surr_key, 5, concat_ws('+', n, st, c, s) FROM m
  UNION ALL SELECT surr_key, 6, concat_ws('+', n, s, co) FROM m
  UNION ALL SELECT surr_key, 7, concat_ws('+', n, st, s, co) FROM m
  UNION ALL SELECT surr_key, 8, concat_ws('+', n, co) FROM m
  UNION ALL SELECT surr_key, 9, concat_ws('+', n, st, c, s, z, z4, co) FROM m
  UNION ALL SELECT surr_key, 10, n FROM m
)
SELECT surr_key, CAST(tier AS INTEGER) AS tier, regexp_replace(k, '\s+', '+', 'g') AS search_key FROM k
