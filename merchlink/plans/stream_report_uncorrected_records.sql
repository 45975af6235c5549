-- Spells of failing deliveries that no clean one ends within 30 days, once the stream has passed that day.
WITH deliveries AS (
  SELECT source_file, line_no, rec_id, name, addr1, addr2, city, state, zip, country, loaded_at FROM merchant_records
  UNION SELECT source_file, line_no, rec_id, name, addr1, addr2, city, state, zip, country, loaded_at FROM merchant_corrections
), c AS (
  SELECT rec_id, loaded_at, source_file, line_no,
         trim(regexp_replace(coalesce(name, ''), '[^ -~]', '', 'g'), ' ') AS name,
         trim(regexp_replace(coalesce(addr1, ''), '[^ -~]', '', 'g'), ' ') AS addr1,
         trim(regexp_replace(coalesce(addr2, ''), '[^ -~]', '', 'g'), ' ') AS addr2,
         trim(regexp_replace(coalesce(city, ''), '[^ -~]', '', 'g'), ' ') AS city,
         trim(regexp_replace(coalesce(state, ''), '[^ -~]', '', 'g'), ' ') AS state,
         trim(regexp_replace(coalesce(zip, ''), '[^ -~]', '', 'g'), ' ') AS zip,
         trim(regexp_replace(coalesce(country, ''), '[^ -~]', '', 'g'), ' ') AS country
  FROM deliveries
), labelled AS (
  SELECT rec_id, loaded_at, source_file, line_no, CASE
    WHEN addr1 = addr2 THEN 'address line1 and address line 2 are same'
    WHEN name = '' THEN 'Business name should be present'
    WHEN regexp_full_match(zip, '0*') THEN 'zip cannot be defaulted to 0'
    WHEN length(city) = 1 AND NOT regexp_full_match(city, '[A-Za-z+]') THEN 'city name should be populated with albhabets'
    WHEN regexp_full_match(name, '[0-9]+') THEN 'Numbers found in Business Name'
    WHEN lower(city) = 'usa' THEN 'city name cannot have country populated'
    WHEN regexp_full_match(city, '[0-9]*') THEN 'city name cannot contain numbers and zip codes'
    WHEN contains(name, 'www.') OR contains(name, 'WWW.') OR contains(name, '.com') OR contains(name, '.COM')
      THEN 'business name cannot contain urls'
    ELSE 'No Missing Fields' END AS comments
  FROM c
), times AS (
  SELECT rec_id, loaded_at, bool_or(comments = 'No Missing Fields') AS clean,
         arg_min(struct_pack(source_file, line_no, comments), (source_file, line_no)) AS first
  FROM labelled GROUP BY ALL
), placed AS (
  SELECT *, lag(clean, 1, true) OVER (PARTITION BY rec_id ORDER BY loaded_at) AS clean_before,
         min(CASE WHEN clean THEN loaded_at END) OVER (PARTITION BY rec_id ORDER BY loaded_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS corrected
  FROM times
)
SELECT rec_id, loaded_at AS broken_since, loaded_at + INTERVAL 720 HOUR AS due_at, first.source_file, first.line_no, first.comments
FROM placed
WHERE NOT clean AND clean_before AND (corrected IS NULL OR corrected > loaded_at + INTERVAL 720 HOUR)
  AND (SELECT max(loaded_at) FROM deliveries) > loaded_at + INTERVAL 720 HOUR
