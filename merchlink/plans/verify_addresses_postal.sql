-- Each merchant row's street, city, state and zip from its current postal answer, else its own.
WITH a AS (
  SELECT upper(trim(coalesce(name, ''), ' ')) AS name, upper(trim(coalesce(addr1, ''), ' ')) AS addr1,
         upper(trim(coalesce(addr2, ''), ' ')) AS addr2, upper(trim(coalesce(city, ''), ' ')) AS city,
         upper(trim(coalesce(state, ''), ' ')) AS state, upper(trim(coalesce(zip, ''), ' ')) AS zip,
         NOT contains(response_xml, '<Error>') AS ok, response_xml
  FROM (SELECT *, upper(trim(coalesce(name, ''), ' ')) AS k_name, upper(trim(coalesce(addr1, ''), ' ')) AS k_addr1,
               upper(trim(coalesce(addr2, ''), ' ')) AS k_addr2, upper(trim(coalesce(city, ''), ' ')) AS k_city,
               upper(trim(coalesce(state, ''), ' ')) AS k_state, upper(trim(coalesce(zip, ''), ' ')) AS k_zip FROM postal_responses) q
  QUALIFY row_number() OVER (PARTITION BY k_name, k_addr1, k_addr2, k_city, k_state, k_zip ORDER BY fetched_at DESC, resp_id DESC) = 1
), v AS (
  SELECT name, addr1, addr2, city, state, zip, ok,
    CASE WHEN ok THEN replace(replace(replace(replace(replace(regexp_extract(response_xml, '<FirmName>(.*?)</FirmName>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') ELSE '' END AS v_name,
    CASE WHEN ok THEN replace(replace(replace(replace(replace(regexp_extract(response_xml, '<Address2>(.*?)</Address2>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') ELSE '' END AS v_street,
    CASE WHEN ok THEN replace(replace(replace(replace(replace(regexp_extract(response_xml, '<City>(.*?)</City>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') ELSE '' END AS v_city,
    CASE WHEN ok THEN replace(replace(replace(replace(replace(regexp_extract(response_xml, '<State>(.*?)</State>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') ELSE '' END AS v_state,
    CASE WHEN ok THEN replace(replace(replace(replace(replace(regexp_extract(response_xml, '<Zip5>(.*?)</Zip5>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') ELSE '' END AS v_zip5,
    CASE WHEN ok THEN replace(replace(replace(replace(replace(regexp_extract(response_xml, '<Zip4>(.*?)</Zip4>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') ELSE '' END AS v_zip4
  FROM a
), r AS (
  SELECT source_file || '_' || CAST(line_no AS VARCHAR) AS surr_key,
         upper(trim(coalesce(name, ''), ' ')) AS name, upper(trim(coalesce(addr1, ''), ' ')) AS addr1,
         upper(trim(coalesce(addr2, ''), ' ')) AS addr2, upper(trim(coalesce(city, ''), ' ')) AS city,
         upper(trim(coalesce(state, ''), ' ')) AS state, upper(trim(coalesce(zip, ''), ' ')) AS zip
  FROM merchant_records
), j AS (
  SELECT r.*, v.ok IS NOT NULL AS answered, coalesce(v.ok, false) AS ok, coalesce(v.v_name, '') AS v_name,
         coalesce(v.v_street, '') AS v_street, coalesce(v.v_city, '') AS v_city, coalesce(v.v_state, '') AS v_state,
         coalesce(v.v_zip5, '') AS v_zip5, coalesce(v.v_zip4, '') AS v_zip4
  FROM r LEFT JOIN v USING (name, addr1, addr2, city, state, zip)
), z AS (
  SELECT *, CASE WHEN v_zip5 <> '' THEN v_zip5 ELSE substr(zip, 1, 5) END AS zip5 FROM j
)
SELECT surr_key,
  CASE WHEN v_street <> '' THEN v_street ELSE addr1 || CASE WHEN addr2 <> '' THEN ' ' || addr2 ELSE '' END END AS street,
  CASE WHEN v_city <> '' THEN v_city ELSE city END AS city,
  CASE WHEN v_state <> '' THEN v_state ELSE state END AS state,
  zip5, CASE WHEN zip5 = '' THEN v_zip4 ELSE '' END AS zip4,
  ok AS postal_hit, (NOT ok OR v_name = '') AS firm_missing
FROM z
